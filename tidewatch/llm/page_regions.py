"""Labelled pages for training the page model, composed at random from names of page regions.

The lists say how sites commonly name the parts of a page. A made-up page puts
some of these parts together in the usual order; each part's label is known.
"""

from __future__ import annotations

import random

# Elements around an article, with what their class or id usually says.
ARTICLE = [
    "article", "article class=post", "main", "main id=main", "div class=article-body", "div class=post-content",
    "div id=content", "div class=entry-content", "section class=story", "div itemprop=articleBody", "div class=text",
    "div class=page-content", "div class=main-content", "div role=main", "section class=article",
]
# Parts that are not the article, and whether they are mostly links, short text or whole sentences.
OTHER = {
    "links": [
        "nav", "nav class=menu", "ul class=navigation", "div class=breadcrumbs", "div class=tags", "ul id=menu",
        "div class=related-posts", "div class=share-buttons", "div class=social", "div class=pagination", "div class=navbar",
        "aside class=links", "div class=topics", "section class=recommended", "div class=toc", "div role=navigation",
    ],
    "short": [
        "header", "header class=site-header", "div class=logo", "div class=byline-tools", "footer", "footer class=page-footer",
        "div id=footer", "div class=copyright", "div class=banner", "form", "form class=search", "form id=newsletter",
        "div class=login", "div class=subscribe-form", "div id=header", "div class=topbar", "div role=banner",
        "div class=masthead", "div class=bottom-bar", "fieldset", "div role=contentinfo",
    ],
    "sentences": [
        "aside", "aside class=sidebar", "div class=sidebar", "div id=sidebar", "div class=widget", "div class=ad", "div class=ads",
        "div class=advert", "div class=advertisement", "div class=promo", "div class=sponsored", "div class=cookie-notice",
        "div class=cookie-banner", "div id=consent", "div class=notice", "div class=popup", "div class=modal", "div class=alert",
        "section class=comments", "section id=comments", "div class=comment-list", "div class=comment", "ol class=comments",
        "div class=replies", "div class=disqus-thread", "div class=newsletter", "div class=disclaimer", "div class=gdpr",
        "div class=overlay", "div class=reader-comments", "div class=discussion", "div class=responses", "div role=complementary",
    ],
}
WORDS = "the river ran past a small town where people had lived for many years and worked with what it gave them".split()

# Share of pages without an element of their own for the article.
PLAIN_PAGES = 0.35


def _sentence(rng: random.Random, least: int, most: int) -> str:
    return " ".join(rng.choices(WORDS, k=rng.randint(least, most))).capitalize() + "."


def _element(name: str, inner: str, main: bool) -> str:
    tag, _, attribute = name.partition(" ")
    return f"<{tag} {attribute} data-main={int(main)}>{inner}</{tag}>"


def _other(rng: random.Random, kind: str | None = None) -> str:
    kind = kind or rng.choice(list(OTHER))
    if kind == "links":
        inner = "".join(f"<li><a href=/>{_sentence(rng, 1, 3)[:-1]}</a></li>" for _ in range(rng.randint(2, 8)))
        inner = inner if rng.random() < 0.5 else f"<ul>{inner}</ul>"
    elif kind == "short":
        inner = rng.choice(["{}", "<p>{}</p>", "<div>{}</div>", "<h2>{}</h2>"]).format(_sentence(rng, 1, 8))
    else:
        inner = "".join(rng.choice(["<p>{}</p>", "<div>{}</div>", "<h3>{}</h3>", "{}"]).format(_sentence(rng, 2, 40))
                        for _ in range(rng.randint(1, 4)))
    return _element(rng.choice(OTHER[kind]), inner, False)


def _plain_page(rng: random.Random, text: str) -> str:
    """A page whose article stands in the body itself, or in an element whose name says nothing."""
    if rng.random() < 0.5:
        text = f"<div class={''.join(rng.choices('abcdefghijklmnopqrstuvwxyz', k=6))}>{text}</div>"
    before = "".join(_other(rng, rng.choice(["links", "short"])) for _ in range(rng.choice([0, 0, 1, 2])))
    after = "".join(_other(rng) for _ in range(rng.choice([0, 0, 1, 2])))
    return f"<html><body data-main=1>{before}{text}{after}</body></html>"


def labelled_page(rng: random.Random) -> str:
    """One page; elements with data-main=1 hold the article, those with data-main=0 hold something else."""
    title = f"<h1>{_sentence(rng, 2, 12)}</h1>"
    body = [rng.choice([title, f"<header>{title}</header>", ""])]
    for _ in range(rng.randint(1, 10)):
        text = _sentence(rng, 1, 80)
        body.append(rng.choice(["<p>{}</p>"] * 6 + ["<h2>{}</h2>", "<blockquote><p>{}</p></blockquote>", "<ul><li>{}</li></ul>",
                                                    "<div><p>{}</p></div>", "<section><p>{}</p></section>",
                                                    "<table><tr><td>{}</td></tr></table>", "<pre>{}</pre>",
                                                    "<figure><figcaption>{}</figcaption></figure>"]).format(text))
        if rng.random() < 0.12:
            body.append(_other(rng))
    if rng.random() < PLAIN_PAGES:
        return _plain_page(rng, "".join(body[rng.randint(0, 1) : rng.randint(2, len(body))]))
    article = _element(rng.choice(ARTICLE), "".join(body), True)
    if rng.random() < 0.3:
        article = f"<div class={rng.choice(['container', 'wrapper', 'row', 'page', 'layout'])}>{article}{_other(rng)}</div>"
    before = "".join(_other(rng, rng.choice([None, "links", "short"])) for _ in range(rng.randint(0, 4)))
    after = "".join(_other(rng) for _ in range(rng.randint(0, 4)))
    return f"<html><body data-main=0>{before}{article}{after}</body></html>"


def labelled_pages(count: int = 800, seed: int = 3) -> list[str]:
    rng = random.Random(seed)
    return [labelled_page(rng) for _ in range(count)]
