"""The text operators on small rows that the tests build, odd ones included."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from slaboard.llm import byte_pairs, decontamination, languages, licenses, main_text, near_duplicates, neighbours, quality, url_lists, web_archives
from slaboard.session import run_dir, ship_package

WORDS = [a + b + c for a in ("ka", "lo", "mi", "nu", "te") for b in ("ra", "so", "vi", "ne") for c in ("n", "ts", "la", "rok", "p")]


def prose(seed: int, n: int) -> list[str]:
    """Invented words."""
    return random.Random(seed).choices(WORDS, k=n)


def table(spark, texts, schema="doc_id long, text string"):
    return spark.createDataFrame(list(enumerate(texts)), schema)


ODD = [None, "", " \n", "!!! ???", "a", "a" * 5000, "ab" * 1500, "Straße 1é x y", "tail  \n\n  spaces   ", "it's we'll 123 ####", "x " * 3000]


def test_tokens_equal_the_reference_tokenizer_and_decode_back(spark):
    ranks = byte_pairs.default_ranks()
    plain = tiktoken.Encoding("plain", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [*ODD, " ".join(prose(1, 400)), "<|endoftext|>"]
    rows = byte_pairs.decode(byte_pairs.encode(table(spark, texts), ranks), ranks).collect()
    for row in rows:
        text = row.text or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == plain.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_short_and_long_words_merge_alike():
    ranks = byte_pairs.default_ranks()
    words = [*prose(9, 300), "aaaa", "ababab", "zzzzzzz", "\u00e9\u00e8\u00e9\u00e8"]
    found = []
    for query in (byte_pairs.ENCODE_SQL, byte_pairs.ENCODE_LONG_SQL):
        encoder = byte_pairs.Encoder(ranks)
        encoder._encode_words(list(dict.fromkeys(words)), query)
        found.append(encoder.encoded)
    assert found[0] == found[1]


def test_long_texts_are_cut_only_between_words():
    text = " ".join(prose(2, 260_000)) + "\n  end"
    pieces = list(byte_pairs.parts(text))
    split = byte_pairs.regex.compile(byte_pairs.SPLIT_PATTERN).findall
    assert len(pieces) > 1 and [w for p in pieces for w in split(p)] == split(text)


def test_licence_places_and_expressions(spark):
    ship_package(spark)
    texts = [*ODD, "MIT\nLicense, mit license; CC-BY-NC", "SPDX-License-Identifier: GPL-3.0 AND (MIT OR Apache-2.0)\n", "SPDX-License-Identifier: MIT OR\n"]
    found = [r[0] for r in table(spark, texts).orderBy("doc_id").select(licenses.scan_licenses(F.col("text"))).collect()]
    assert found[0].n_words == found[1].n_words == found[3].n_words == 0 and found[4].n_words == 1
    assert [(p.label, p.word) for p in found[-3].places if p.base] == [("mit", 0), ("mit", 2), ("cc-by", 4)]
    assert found[-2].identifiers == ["apache-2.0", "gpl-3.0", "mit"] and found[-2].permitted is False
    assert found[-1].identifiers == [] and found[-1].permitted is None


@pytest.mark.parametrize(("line", "names"), [
    ("MIT Copyright 2020", ["mit"]), ("MIT, see below", ["mit"]), ("(MIT OR GPL-2.0+) */", ["gpl-2.0+", "mit"]), ("Apache-2.0-->", ["apache-2.0"]),
    ("MIT) or ISC", ["mit"]), (", MIT", []), ("(MIT Copyright", []),
])
def test_text_after_an_identifier_ends_it(line, names):
    scanner = licenses.Scanner(licenses.PHRASES, licenses.MORE_PHRASES, licenses.PERMITTED)
    assert scanner.scan(f"# SPDX-License-Identifier: {line}\nmore")["identifiers"] == names


@pytest.mark.parametrize(("expression", "allowed"), [("mit or gpl-2.0 and x", True), ("(mit or gpl-2.0) and x", False), ("mit with y and isc", True)])
def test_expression_precedence(expression, allowed):
    assert licenses.evaluate(licenses.to_postfix(expression), licenses.PERMITTED)[0] is allowed


@pytest.mark.parametrize("expression", ["", "mit and", "(mit", "mit)", "mit isc", "or mit"])
def test_malformed_expressions(expression):
    with pytest.raises(ValueError):
        licenses.to_postfix(expression)


def test_languages_are_told_apart_on_unseen_texts(spark):
    kinds = {"aa": "kalomi", "bb": "struwe"}
    make = lambda lang, seed: " ".join("".join(random.Random(seed * 100 + i).choices(kinds[lang], k=5)) for i in range(30))
    rows = [(i, make(lang, i), lang) for i, lang in enumerate(["aa", "bb"] * 60)] + [(900, None, "aa"), (901, "?!", None), (902, "\u00bd \u00b2 7", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.fit_languages(docs.where("doc_id < 80"))
    got = docs.where("doc_id >= 80").select("doc_id", "lang", languages.predict_language(F.col("text"), model).alias("p")).collect()
    assert all(r.p.lang == (r.lang if r.doc_id < 900 else "und") and 0 <= r.p.score <= 1 for r in got)
    nothing = languages.fit_languages(docs.limit(0))
    assert {r[0].lang for r in docs.select(languages.predict_language(F.col("text"), nothing)).collect()} == {"und"}


def test_quality_is_learned_and_odd_texts_have_scores(spark):
    noisy = lambda words: " ".join(w + "$$%" for w in words)
    texts = [" ".join(prose(i, 60)) if i % 2 else noisy(prose(i, 60)) for i in range(200)] + ODD
    docs = table(spark, texts).withColumn("n_chars", F.length("text"))
    labels = spark.createDataFrame([(i, i % 2) for i in range(120)] + [(500, None)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    scores = {r[0]: r[1] for r in docs.select("doc_id", quality.score_quality(F.col("text"), F.col("n_chars"), model)).collect()}
    assert all((scores[i] >= 0.7) == bool(i % 2) for i in range(120, 200))
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == len(texts)


def test_pair_sum_equals_all_pairs():
    machine = quality.FactorisationMachine(0.1, np.random.default_rng(1).normal(0, 0.3, (quality.FEATURES, quality.FACTORS + 1)))
    words, structure = np.array([3, 8, 3]), np.arange(quality.WORD_BUCKETS, quality.FEATURES, quality.BINS)[None]
    rows = np.vstack([machine.table[words] / 3, machine.table[structure[0]]])
    pairs = sum(rows[i, 1:] @ rows[j, 1:] for i in range(len(rows)) for j in range(i))
    want = 1 / (1 + np.exp(-(0.1 + rows[:, 0].sum() + pairs)))
    assert machine.score(words, np.array([0, 3]), structure)[0] == pytest.approx(want, abs=1e-8)


def test_near_duplicates_join_copies_and_leave_others(spark):
    base = prose(5, 300)
    edited = [*base[:150], "changed", *base[151:]]
    texts = [" ".join(base), " ".join(edited), " ".join(base), " ".join(prose(6, 300)), "one two", "One, two!", *ODD]
    docs = table(spark, texts).withColumn("copy", F.lit(1)).withColumn("node", F.lit("x"))
    got = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs, run_dir(spark, "t")).collect()}
    assert len(got) == len(texts) and [got[i] for i in range(6)] == [0, 0, 0, 3, 4, 4]
    assert got[6] == got[7] == 6 and got[11] == 11
    assert near_duplicates.duplicate_classes(docs.limit(0), run_dir(spark, "t")).isEmpty()


def test_similarity_allows_shingles_that_share_a_hash():
    rows = np.array([(5, 1), (5, 1), (6, 1), (7, 1)], near_duplicates._PACKED).tobytes()
    assert near_duplicates.similarity(rows, rows) == pytest.approx(0.6)


def test_blocks_find_the_pairs_that_single_comparisons_find():
    rarity = np.ones(near_duplicates.BUCKETS, np.float32)
    base = prose(7, 80)
    texts = [" ".join(base[: 40 + i] + prose(i, 40 - i)) for i in range(0, 40, 2)]
    packed = list(near_duplicates.pack(pa.array(texts, pa.large_string()), rarity))
    a, b = near_duplicates.links_in_block(np.arange(len(texts)), packed, 0.7)
    want = {(i, j) for i in range(len(texts)) for j in range(i + 1, len(texts)) if near_duplicates.similarity(packed[i], packed[j]) >= 0.7}
    assert set(zip(a.tolist(), b.tolist(), strict=True)) == want and want


def test_documents_unlike_the_leader_are_compared_with_its_followers(spark):
    base = prose(15, 200)
    texts = [" ".join([*prose(16, 24), *base[24:]]), " ".join([*prose(16, 12), *base[12:]]), " ".join(prose(17, 200)), " ".join(base)]
    rarity = np.ones(near_duplicates.BUCKETS, np.float32)
    packed = list(near_duplicates.pack(pa.array(texts, pa.large_string()), rarity))
    assert near_duplicates.similarity(packed[0], packed[3]) < 0.8 <= min(near_duplicates.similarity(packed[1], packed[k]) for k in (0, 3))
    nodes = spark.createDataFrame([(k, [1]) for k in range(4)], "node long, keys array<long>")  # one group, led by the last
    links = near_duplicates.linked_pairs(nodes, table(spark, texts, "node long, text string"), rarity, run_dir(spark, "t"), 0.8)
    assert {frozenset(x) for x in links.collect()} == {frozenset((1, 3)), frozenset((0, 1))}


def test_archives_give_back_payloads_that_contain_record_starts(spark):
    fake = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"  # made up to mislead the reader
    shared = "shared " * 300
    pages = [(1, "http://a/", shared), (2, None, f"<p>{fake}{fake}</p>"), (3, "http://b/\r\nx", shared), (4, "u", None), (5, "u", "WARC/1.0\r\n"), (6, "u", "é" * 700), (7, "u", fake)]
    pages += [(8 + k, f"http://c/{end}Content-Length: 3", "text") for k, end in enumerate("\u2028\u2029\u0085")]  # ends of lines elsewhere
    folder = run_dir(spark, "t")
    web_archives.write_archives(web_archives.plan_records(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), folder), f"{folder}/archives")
    got = {r.id: r for r in web_archives.read_archives(spark, f"{folder}/archives", folder).collect()}
    assert len(got) == len(pages) and got["<urn:page:1>"].refers_to == "<urn:page:3>"
    assert all(f"sha1:{r.read_digest}" == r.digest for r in got.values() if r.type == "response")


def test_neighbours_equal_brute_force_on_small_tables(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(60, 6))
    x[7] = x[9]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(100, None), (101, [0.0] * 6), (102, [float("nan")] * 6), (103, [None] * 6), (104, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), run_dir(spark, "t"), k=5).orderBy("query_id", "rank").collect()
    want = [(q, int(j)) for q in (0, 20, 40) for j in [j for j in np.argsort(-(x @ x[q]), kind="stable") if j != q][:5]]
    assert [(r.query_id, r.vec_id) for r in got] == want


def test_main_text_keeps_the_article_only(spark):
    ship_package(spark)
    page = """<title>T</title><nav><a href=x>Menu</a></nav><div class="ad">Buy this now.</div><article><h1>Head &amp; more</h1><p>One
    <b>two</b><br>three<p>Er.</article><div class=comments><article>I disagree.</article></div><footer>&copy; us</footer><script>var a="<p>x</p>"""
    pages = table(spark, [page, None, "", "<p>unclosed <a", "&lt;b&gt;"], "page_id long, html string")
    got = [r[0] for r in pages.orderBy("page_id").select(main_text.main_text(F.col("html"))).collect()]
    assert got[0] == "Head & more\n\nOne two three\n\nEr." and got[1] == got[2] == ""


@pytest.mark.parametrize("name", ["page has-sidebar", "no-sidebar", "layout_x with-menu", "page-without-ads"])
def test_articles_inside_elements_that_name_the_layout_are_kept(name):
    text = " ".join(prose(40, 30))
    page = f'<div class="{name}"><article><p>{text}</p></article><div class="right-sidebar"><article>Read more.</article></div></div>'
    assert main_text.extract(page, main_text.train_tree()) == text


def test_main_text_keeps_short_blocks_between_texts_on_pages_without_article_tags():
    long = [" ".join(prose(30 + k, 40)) for k in range(3)]
    kept = ["A short title", long[0], "A heading", long[1], "Who is there?", "Only me.", "Come in, then.", "one thing", "another thing", long[2]]
    menu = "<div><a href=a>Home</a></div><div><a href=b>News</a></div>"
    page = f"{menu}{''.join(f'<p>{text}</p>' for text in kept)}{menu}<p>All about us</p>{menu}"
    assert main_text.extract(page, main_text.train_tree()).split("\n\n") == kept


def test_lists_apply_only_while_entries_are_in_force(spark):
    changes = spark.sql("""SELECT * FROM VALUES ('l', 'bad.example', timestamp'2024-01-02', 'add'), ('l', 'bad.example', timestamp'2024-01-05', 'remove'),
        ('l', 'ok.example/Ads/', timestamp'2024-01-01', 'add'), ('l', null, timestamp'2024-01-01', 'add') AS t(list, entry, changed_at, action)""")
    captures = spark.sql("""SELECT * FROM VALUES (1, 'http://www.bad.example:80/x', timestamp'2024-01-01'), (2, 'http://www.BAD.example/x', timestamp'2024-01-02'),
        (3, 'https://bad.example', timestamp'2024-01-05'), (4, 'http://ok.example/ads/1?q', timestamp'2024-02-01'), (5, 'http://ok.example/adsx', timestamp'2024-02-01'),
        (6, null, timestamp'2024-01-03'), (7, 'http://bad.example', null), (8, 'http://notbad.example/', timestamp'2024-01-03') AS t(page_id, url, fetched_at)""")
    got = {r.page_id: r.blocked for r in url_lists.judge_captures(captures, url_lists.intervals(changes)).collect()}
    assert got == {1: False, 2: True, 3: False, 4: True, 5: False, 6: False, 7: False, 8: False}


def test_leaks_are_found_within_the_edit_budget(spark):
    item = " ".join(prose(11, 30))
    near = item.replace("ka", "kb", 1)
    texts = [f"{' '.join(prose(12, 50))}. {item.upper()}! {' '.join(prose(13, 50))}", near, " ".join(prose(14, 500)), *ODD]
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "short"), (1, item)], "item_id long, text string")
    got = {r.doc_id: [(p.item_id, p.edits) for p in r.passages] for r in decontamination.contaminated(table(spark, texts), benchmark).collect()}
    assert got.pop(0) == [(1, 0)] and got.pop(1) == [(1, 1)] and not any(got.values())
    assert decontamination.contaminated(table(spark, texts), benchmark.limit(0)).where("size(passages) > 0").isEmpty()


def test_short_passages_at_the_start_are_found_beside_long_benchmark_texts():
    short = [" ".join(prose(20 + k, 15)) for k in range(20)]
    searcher = decontamination.Searcher(list(range(21)), [*short, " ".join(prose(18, 1500))], decontamination.EDITS)
    texts = [f"{item} {' '.join(prose(50 + k, 40 + k))}" for k, item in enumerate(short)]
    assert searcher.search(pa.array(texts, pa.large_string())) == [[{"item_id": k, "edits": 0}] for k in range(20)]
