"""Text operators against plain Python on small rows; all texts are made up for the tests."""

import base64
import itertools
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import language_filter
from tidewatch.llm import language_id, licence_scan, page_text
from tidewatch.llm.byte_bpe import byte_pair_codec
from tidewatch.llm.decontamination import find_benchmark_items, remove_contaminated
from tidewatch.llm.fixity import audit_replica
from tidewatch.llm.jobs import tokenizer_file
from tidewatch.llm.line_rules import clean_documents, judge_documents
from tidewatch.llm.near_duplicates import _spanning, _with_partner, drop_near_duplicates, likely_among, near_duplicate_groups
from tidewatch.llm.page_regions import labelled_pages
from tidewatch.llm.preference import format_preferences
from tidewatch.llm.simple8b import block_bounds, pack, unpack
from tidewatch.llm.token_files import read_token_files, write_token_files
from tidewatch.operators.graph import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = [f"w{i}" for i in range(400)]


def _texts(seed: int = 1) -> list:
    """Random texts, edited copies of some, and odd ones."""
    rng = random.Random(seed)
    texts = [" ".join(rng.choices(VOCABULARY, k=rng.randint(1, 120))) for _ in range(40)]
    for text in texts[:20]:
        words = text.split()
        for _ in range(4):
            copy = list(words)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(VOCABULARY)
            texts.append(" ".join(copy))
    return [*texts, texts[0], texts[0].upper(), "", None, " \n\t ", "one", "one two three", "é ñ 漢字\x00 it's we'll  x\n\n y ",
            "long " * 3000, "x" * 3000]


def _docs(spark, texts: list):
    return spark.createDataFrame([(i, t, "en", f"h{i % 2}") for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string")


def test_near_duplicate_groups_match_all_pairs(spark):
    texts = _texts()
    sets = []
    for text in texts:
        words = [w.lower() for w in WORD.findall(text or "")]
        sets.append({tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set()))
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = {r.doc_id: r for r in near_duplicate_groups(_docs(spark, texts)).collect()}
    assert [found[i].component_id for i in range(len(texts))] == group
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert {i for i in found if found[i].kept} == {i for i, g in enumerate(group) if i == g}
    kept = drop_near_duplicates(_docs(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


def test_full_sets_go_only_where_a_partner_is(spark):
    """Nodes 1 and 2 may be linked; 3 has another sketch, 4 another size, 5 is in the component of 1, 6 met 1 in an earlier band."""
    bands, other = [7, 8], [6, 8]
    rows = [(8, 1, 1, 1, 100, other, 0), (8, 1, 2, 2, 95, bands, 1), (8, 1, 3, 3, 100, [5, 8], -1), (8, 1, 4, 4, 10, [4, 8], 0),
            (9, 1, 5, 1, 100, [3, 9], 0), (9, 1, 1, 1, 100, [2, 9], 0), (8, 1, 6, 6, 10, [4, 8], 0)]
    placed = spark.createDataFrame(
        [(*r[:-1], [r[-1]] * 4) for r in rows],
        "key long, band int, node int, component int, n_shingles long, bands array<long>, sketch array<long>")
    assert sorted((r.key, r.node) for r in _with_partner(placed, 80).collect()) == [(8, 1), (8, 2)]


def test_wanted_rows_are_found_and_few_others(spark):
    rows = spark.range(20000).select("id", F.xxhash64("id").alias("hash"))
    found = {r.id for r in likely_among(rows, rows.where("id % 100 = 0"), "hash").collect()}
    assert found >= set(range(0, 20000, 100)) and len(found) < 210


def test_near_duplicates_of_odd_tables(spark):
    rows = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (None, None)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in near_duplicate_groups(rows).collect()) == [
        (0, 0, True), (0, 0, True), (1, 1, True), (1, 1, True)]
    assert drop_near_duplicates(rows).count() == 2
    assert near_duplicate_groups(rows.limit(0)).count() == 0


def test_document_counts_match_plain_python(spark):
    texts = [*_texts(), "a b c d e x a b c d e y", "l one\nl one\n\nl one\nL one", "# $5 <b> |"]
    for row in judge_documents(_docs(spark, texts)).collect():
        text = texts[row.doc_id] or ""
        words = WORD.findall(text)
        at = defaultdict(list)
        for i in range(len(words) - 4):
            at[tuple(words[i : i + 5])].append(i)
        repeated = {j for places in at.values() if len(places) > 1 for i in places for j in range(i, i + 5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_lines_of_a_host_are_cut_and_empty_documents_dropped(spark):
    rng = random.Random(4)
    own = [" ".join(rng.choices([f"v{i}" for i in range(5000)], k=30)) for _ in range(8)]
    menu = "home news about contact imprint privacy terms help shop search login"
    copies = ["same text " + " ".join(f"c{i}" for i in range(30))] * 8
    docs = spark.createDataFrame([(i, "src", t) for i, t in enumerate([f"{menu}\n\n{t}" for t in own] + copies + [menu.upper()])],
                                 "doc_id long, source string, text string")
    kept = {r.doc_id: r.text for r in clean_documents(docs, max_documents=5).collect()}
    assert kept == {**{i: f"\n{t}" for i, t in enumerate(own)}, **{8 + i: t for i, t in enumerate(copies)}}


def test_edited_copies_do_not_make_their_lines_the_hosts_own(spark):
    rng = random.Random(12)
    words = [f"v{i}" for i in range(5000)]
    original = rng.sample(words, 150)
    texts = []
    for i in range(1000):
        copy = list(original)
        copy[rng.randrange(150)] = f"edit{i}"
        texts.append("\n".join(" ".join(copy[j : j + 25]) for j in range(0, 150, 25)))
    menu, footer = " ".join(rng.sample(words, 20)), " ".join(rng.sample(words, 40))
    stubs = ["\n".join((menu, " ".join(rng.sample(words, 8)), footer)) for _ in range(100)]
    docs = spark.createDataFrame([(i, "copies" if i < 1000 else "stubs", t) for i, t in enumerate(texts + stubs)],
                                 "doc_id long, source string, text string")
    assert {r.doc_id: r.text for r in clean_documents(docs).collect()} == dict(enumerate(texts))


def test_byte_bpe_matches_the_library_and_round_trips(spark):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    encode, decode = byte_pair_codec(spark, path)
    texts = _texts()
    rows = _docs(spark, texts).select("doc_id", encode("text").alias("ids")).select("doc_id", "ids", decode("ids").alias("back"))
    for row in rows.collect():
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text)
        assert bytes(row.back) == text.encode()


def test_simple8b_round_trip_of_all_widths():
    rng = np.random.default_rng(2)
    np.seterr(over="ignore")
    for spread in (1, 4, 16, 40, 64):
        size = rng.integers(1, 2500, 5)
        values = rng.integers(0, 2**63, size.sum(), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        values >>= rng.integers(64 - spread, 64, size.sum()).astype(np.uint64)
        values[rng.random(len(values)) < 0.5] = 0
        blocks, _ = block_bounds(np.concatenate([[0], np.cumsum(size)]))
        words, first = pack(values, blocks)
        assert (unpack(words, first, np.diff(blocks)) == values).all()


def test_token_files_keep_order_and_ids(spark, tmp_path):
    texts = _texts()
    path = tokenizer_file("word_bpe_49k.json")
    write_token_files(_docs(spark, texts).repartition(5), f"{tmp_path}/tokens", path, end_id=1)
    library, start = Tokenizer.from_file(path), 0
    for row in read_token_files(spark, f"{tmp_path}/tokens").orderBy("doc_id").collect():
        ids = [*library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 1]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert zlib.crc32(bytes(row.ids)) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_edited_benchmark_items_are_found_and_clean_texts_are_not(spark):
    rng = random.Random(6)
    words = [f"q{i}" for i in range(3000)]
    items = [" ".join(rng.choices(words, k=30)) for _ in range(5)]
    edited = items[1].split()
    edited[7], edited[20] = "changed", "also"
    del edited[13]
    filler = [" ".join(rng.choices(words, k=80)) for _ in range(6)]
    texts = [f"{filler[0]} {items[0]} {filler[1]}", f"{filler[2]} {' '.join(edited)}", filler[3], None, "", filler[4].upper()]
    docs = _docs(spark, texts)
    bench = spark.createDataFrame([*enumerate(items), (9, None), (10, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in find_benchmark_items(docs, bench).collect()}
    assert set(found) == {(0, 0), (1, 1)}
    assert (found[0, 0].score, found[0, 0].first_word, found[0, 0].last_word) == (1.0, 80, 109)
    assert 0.7 < found[1, 1].score < 1
    assert sorted(r.doc_id for r in remove_contaminated(docs, bench).collect()) == [2, 3, 4, 5]
    assert find_benchmark_items(docs, bench.limit(0)).count() == 0


def test_items_with_every_fifth_word_replaced_are_found(spark):
    item = [f"q{i}" for i in range(20)]
    edited = [f"other{i}" if i % 5 == 4 else w for i, w in enumerate(item)]
    bench = spark.createDataFrame([(0, " ".join(item))], "item_id long, text string")
    docs = _docs(spark, ["some text " + " ".join(edited) + " and more", "q3 q4 q5 is all that this text shares with it"])
    assert [(r.doc_id, r.first_word, r.last_word) for r in find_benchmark_items(docs, bench).collect()] == [(0, 2, 20)]


def test_language_of_held_out_documents(spark):
    rng = random.Random(8)
    syllables = {"aa": ["ba", "ko", "ri", "sum"], "bb": ["tch", "eu", "on", "ple"], "cc": ["ñi", "za", "dor", "ue"]}
    rows = [(i, " ".join("".join(rng.choices(s, k=3)) for _ in range(rng.randint(5, 40))), lang)
            for i, (lang, s) in enumerate(list(syllables.items()) * 40)]
    docs = spark.createDataFrame(rows + [(900, None, "aa"), (901, "12 !?", None)], "doc_id long, text string, lang string")
    model = language_id.fit_language_model(docs.where("doc_id < 60"))
    found = {r.doc_id: r.f for r in docs.select("doc_id", language_id.identify_languages(docs, model).alias("f")).collect()}
    assert sum(found[i].lang_pred == lang for i, _, lang in rows[60:]) >= 0.95 * len(rows[60:])
    assert [tuple(found[i]) for i in (900, 901)] == [("und", 0.0)] * 2
    assert language_id.fit_language_model(docs.limit(0)) is None


def test_documents_without_any_language_label_stay(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "漢字", None), (3, "12 !?", None), (4, None, None)],
                                 "doc_id long, text string, lang string")
    assert sorted(tuple(r) for r in language_filter(spark, docs, "").collect()) == [(1, "some text", None), (2, "漢字", None)]


def test_gradient_of_the_language_network():
    rng = np.random.default_rng(0)
    weights = {k: v.astype(float) for k, v in language_id._new_weights(3, rng).items()}
    codes, language = rng.integers(97, 100, (5, 4)).astype(np.uint8), rng.integers(0, 3, 5)
    _, grad = language_id.gradients(weights, codes, language)
    for name, own in grad.items():
        at = np.unravel_index(np.abs(own).argmax(), own.shape)
        loss = []
        for step in (1e-4, -1e-4):
            moved = {k: v.copy() for k, v in weights.items()}
            moved[name][at] += step
            loss.append(language_id.gradients(moved, codes, language)[0])
        assert own[at] == pytest.approx((loss[0] - loss[1]) / 2e-4, rel=1e-3)


def test_page_marginals_match_enumeration_and_held_out_pages():
    page = page_text.parse_page("<body><div class=x><p>a</p><nav>b</nav></div><p>c</p></body>")
    rng = np.random.default_rng(0)
    model = page_text.Potentials(rng.normal(size=page_text.FEATURES), rng.normal(size=(page_text.KINDS, 2, 2)))
    total = np.zeros((len(page.parent), 2))
    for labels in itertools.product((0, 1), repeat=len(page.parent)):
        score = sum(model.unary[list(f)].sum() * y for f, y in zip(page.features, labels, strict=True))
        score += sum(model.child[page.kind[i], labels[page.parent[i]], labels[i]] for i in range(1, len(labels)))
        total[np.arange(len(labels)), labels] += np.exp(score)
    found, _ = page_text.marginals(page_text.forest([page]), model)
    assert found == pytest.approx(total / total.sum(axis=1, keepdims=True))

    trained = page_text.train([page_text.parse_page(p) for p in labelled_pages(300)])
    held_out = [page_text.parse_page(p) for p in labelled_pages(100, seed=77)]
    texts = page_text.main_text(held_out, trained)
    right = [t == "\n".join(b for at, b in p.blocks if p.label[at] == 1) for p, t in zip(held_out, texts, strict=True)]
    assert sum(right) >= 95


@pytest.mark.parametrize(("html", "blocks"), [
    ("<div>A <button>x</div><p>B</p>", ["A", "B"]),
    ("<body><select><option>x<p>A</p>B</body>", ["A", "B"]),
    ("<body><object>x<div>A</div><svg><g></svg><p>B</p>", ["A", "B"]),
    ("<p>A <button>x<div>y</div></button> B</p><p>C", ["A B", "C"]),
    ("<div>A<svg><title>x</title><canvas><p>y</p></canvas></svg>B</div>", ["AB"]),
    ("<head><title>x</title><meta charset=utf-8><p>A</p>B", ["A", "B"]),
    ("<head><title>x</title>A<p>B", ["A", "B"]),
    ("<head><noscript><p>x</p></noscript><style>y</style></head><body>A", ["A"]),
])
def test_unseen_elements_without_end_tag_do_not_hide_the_page(html, blocks):
    page = page_text.parse_page(html)
    assert [text for _, text in page.blocks] == blocks
    assert len({len(x) for x in page[:4]}) == 1


def test_all_names_of_an_element_count():
    names = " ".join(["wide"] * 60)
    article, menu = (page_text.parse_page(f"<div class='{names}' id={x}>A</div>").features[1] for x in ("article", "menu"))
    assert article != menu


def test_page_text_of_whole_and_broken_pages(spark):
    extract = page_text.page_text_extractor(spark)
    html = ["<html><head><title>T</title><script>if(a<b)x()</script></head><body><nav><a href=/>Home</a></nav><article><h1>Big &amp; "
            "small</h1><p>One\n <b>two</b><br>three<p>Four</article><section class=comments><p>First!</p></section></body></html>",
            None, "", "<article><p>cut of", "<p" * 3]
    got = [r[0] for r in spark.createDataFrame([(h,) for h in html], "html string").select(extract("html")).collect()]
    assert got[:4] == ["Big & small\nOne two three\nFour", "", "", "cut of"]


def test_matching_statistics_of_the_notice_automaton():
    rng = np.random.default_rng(1)
    for _ in range(50):
        notices = [rng.integers(0, 3, rng.integers(1, 12)) for _ in range(4)]
        text = rng.integers(0, 4, 25).tolist()
        known = {tuple(n[i:j].tolist()) for n in notices for i in range(len(n)) for j in range(i + 1, len(n) + 1)}
        longest = [max(k for k in range(i + 2) if k == 0 or tuple(text[i + 1 - k : i + 1]) in known) for i in range(len(text))]
        expected = [(i, k) for i, k in enumerate(longest)
                    if k >= licence_scan.MIN_RUN and (i + 1 == len(text) or longest[i + 1] <= k)]
        assert [(end, k) for end, k, _ in licence_scan.NoticeAutomaton(notices).long_runs(text)] == expected


def test_licence_phrases_and_notices(spark):
    texts = ["Intro. Licensed under the Apache\nLicense, version 2.0! End", "cc BY cc by", None, "all rights", "all\x00rights reserved"]
    scan = licence_scan.licence_scanner(spark)
    rows = [r.f for r in _docs(spark, texts).orderBy("doc_id").select(scan("text").alias("f")).collect()]
    assert [s.label for s in rows[0].spans] == ["apache-2.0"] and (rows[0].spans[0].first_word, rows[0].spans[0].share) == (1, 1.0)
    assert (rows[1].n_phrases, rows[1].first_phrase, rows[1].last_phrase, rows[1].phrase_labels) == (2, 0, 2, ["cc-by"])
    assert [(r.n_words, r.n_phrases) for r in rows[2:]] == [(0, 0), (2, 0), (3, 1)]


def test_fixity_audit_finds_exactly_the_damage(spark):
    rows = [("a", i * 70_000, f"record {i}") for i in range(300)] + [(None, 0, None), ("b", 0, "x"), ("b", 0, "x")]
    damaged = [(a, o, "other" if o == 140_000 else p) for a, o, p in rows if o != 70_000] + [("c", 5, "new")]
    schema = "archive string, offset long, payload string"
    found = audit_replica(spark.createDataFrame(rows, schema), spark.createDataFrame(damaged, schema)).collect()
    assert {(r.archive, r.offset, r.status) for r in found} == {
        ("a", 140_000, "changed"), ("a", 70_000, "missing"), ("c", 5, "extra")}
    assert audit_replica(*[spark.createDataFrame([], schema)] * 2).count() == 0


def test_preference_pairs_share_their_longest_prefix(spark):
    schema = "conv_id long, turn long, role string, text string"
    chosen = [(1, 0, "user", "hi"), (1, 1, "assistant", "yes"), (2, 0, "user", None), (3, 0, "assistant", "alone")]
    rejected = [(1, 0, "user", "hi"), (1, 0, "user", "hi"), (1, 1, "assistant", "no"), (1, 2, "user", "why"), (2, 0, "user", None)]
    rows = {r.conv_id: r for r in format_preferences(
        spark.createDataFrame(chosen, schema), spark.createDataFrame(rejected, schema)).collect()}
    one = rows[1]
    assert (one.prompt_turns, one.prompt) == (1, "<|user|>\nhi<|end|>\n")
    assert (one.chosen, one.rejected) == ("<|assistant|>\nyes<|end|>\n", "<|assistant|>\nno<|end|>\n<|user|>\nwhy<|end|>\n")
    assert [one.chosen[s.start : s.end] for s in one.chosen_spans] == ["yes<|end|>\n"]
    assert [one.rejected[s.start : s.end] for s in one.rejected_spans] == ["no<|end|>\n"]
    assert (rows[2].prompt, rows[2].chosen, rows[2].rejected) == ("<|user|>\n<|end|>\n", "", "")
    assert (rows[3].prompt, rows[3].rejected) == ("", "")


def test_columns_with_clashing_names_stay(spark):
    docs = _docs(spark, _texts()).selectExpr("*", "1 AS node", "2 AS kept", "3 AS n_words", "4 AS component_id", "5 AS item_id")
    bench = spark.createDataFrame([(0, "not in any of them")], "item_id long, text string")
    for operator in (drop_near_duplicates, clean_documents, lambda d: remove_contaminated(d, bench)):
        kept = operator(docs)
        assert kept.columns == docs.columns
        assert {tuple(r) for r in kept.select("node", "kept", "n_words", "component_id", "item_id").collect()} == {(1, 2, 3, 4, 5)}


def test_tokenizer_folder_is_a_parameter():
    assert tokenizer_file("x", "/somewhere") == os.path.join("/somewhere", "x")
    assert pa.types.is_struct(licence_scan.ARROW_RESULT)


def test_large_group_of_edited_copies_needs_few_links(spark):
    """Made-up texts: 1,000 copies of one text in one host, one word of each replaced, form one group and count as one document."""
    rng = random.Random(5)
    lines = [" ".join(rng.choices(VOCABULARY, k=25)) for _ in range(6)]
    texts = []
    for i in range(1000):
        copy = [line.split() for line in lines]
        copy[rng.randrange(6)][rng.randrange(25)] = f"edit{i}"
        texts.append("\n".join(" ".join(words) for words in copy))
    docs = spark.createDataFrame([(i, t, "one") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    assert {r.component_id for r in near_duplicate_groups(docs).collect()} == {0}
    assert judge_documents(docs).where("kept AND size(host_lines) = 0").count() == 1000

    # each copy is linked with the same 30 hubs
    links = spark.createDataFrame([(i, -h) for i in range(1, 1001) for h in range(1, 31)], "src long, dst long")
    fewer = _spanning(links)
    assert fewer.count() == 1000 + 29
    ends = fewer.selectExpr("src AS node").union(fewer.selectExpr("dst AS node")).distinct()
    assert {r.component for r in connected_components(ends, fewer).collect()} == {-30}
