"""Pages with little text, without an element for the article, or with hidden parts; all are made up for the tests."""

from tidewatch.llm.page_text import page_text_extractor

TEXT = "The council met on Monday and agreed to repair the old bridge before winter."
LINKS = "<nav><ul><li><a href=/>Home</a></li><li><a href=/>News</a></li></ul></nav>"


def test_short_plain_and_hidden_parts(spark):
    extract = page_text_extractor(spark)
    pages = {
        f"<html><body><p>{TEXT}</p></body></html>": TEXT,
        f"<p>{TEXT}</p><p>Work starts soon.</p>": f"{TEXT}\nWork starts soon.",
        f'<body><div class="hentry"><p>{TEXT}</p></div></body>': TEXT,
        f"<body>{LINKS}<p>{TEXT}</p><footer>Copyright 2020</footer></body>": TEXT,
        f"<article><p>{TEXT}</p><p style='display: none'>Not shown.</p><div hidden><p>Nor is this.</p></div><p>Last.</p></article>":
            f"{TEXT}\nLast.",
        f"<body style='visibility:hidden'><article><p>{TEXT}</p></article></body>": TEXT,  # shown once the page has loaded
        f"<article>{f'<p>{TEXT}</p>' * 20_000}</article>": "\n".join([TEXT] * 20_000),
        "": "",
    }
    rows = spark.createDataFrame([(html,) for html in pages], "html string")
    assert {r.html: r.text for r in rows.select("html", extract("html").alias("text")).collect()} == pages
    assert rows.limit(0).select(extract("html")).count() == 0
