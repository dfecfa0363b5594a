"""Quality rules, pieces, pages, benchmark matches, languages, tool calls and archives on small made-up rows."""

from __future__ import annotations

import hashlib
import json
import math
import os

import pytest
from pyspark.sql import functions as F

from tallyworks.llm import decontamination, language, main_text, pieces, quality_rules, tool_calls, warc


def test_binomial_bound_is_exact(spark):
    for k, n, p in ((0, 10, 0.1), (3, 50, 0.02), (40, 5000, 0.01)):
        got = spark.range(1).select(quality_rules.at_most(F.lit(k).cast("long"), F.lit(n).cast("long"), p)).first()[0]
        assert got == pytest.approx(sum(math.comb(n, i) * p**i * (1 - p)**(n - i) for i in range(k + 1)))


def test_quality_rules_keep_good_and_drop_noisy_documents(spark):
    good = " ".join(f"word{i}" for i in range(80))
    noisy = " ".join(f"word{i} ###$$$&&&" for i in range(80))
    docs = [(i, good, "en") for i in range(3000)] + [(3000 + i, noisy, "en") for i in range(20)] + [(9000, None, None), (9001, "a b " * 60, "en")]
    labels = spark.createDataFrame([(i, 1) for i in range(3000)] + [(3000, 0), (3001, None)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality_rules.apply_quality_rules(spark.createDataFrame(docs, "doc_id long, text string, lang string"), labels).collect()}
    assert all(got[i].kept for i in range(3000)) and not any(got[3000 + i].kept for i in range(20))
    assert got[9000].base_failed and got[9001].base_failed and got[9001].n_repeat_words == 120


def test_pieces_take_the_best_path_and_round_trip(spark):
    known = [bytes([i]) for i in range(256)] + [b" a", b" ab", b"b", b"c", b"bc", b" "]
    scores = [0.0] * 256 + [-1.0, -5.0, -2.0, -1.0, -1.5, -3.0]
    vocabulary = pieces.Vocabulary.build(known, scores, list(range(256)), [False] * 256 + [True] * 6)
    texts = ["abc", "ab", "", None, "  c", "é▁\n", "a" * 500]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    got = pieces.decode_tokens(pieces.encode_texts(rows, vocabulary), vocabulary).orderBy("doc_id").collect()
    assert [r.token_ids for r in got[:4]] == [[256, 260], [256, 258], [], None]
    assert [r.decoded for r in got] == texts


def test_pieces_round_trip_with_a_public_vocabulary(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")
    rows = spark.createDataFrame([(1, " two  spaces\tand 漢字 😀 "), (2, "▁"), (3, None)], "doc_id long, text string")
    assert all(r.restored for r in pieces.encode_documents(rows, f"{folder}/piece_bpe_32k.model").collect())


def test_page_text_without_its_surroundings(spark):
    article = ("<html><head><title>t</title></head><body><header>top</header><nav>menu</nav><article><h1>A &amp; B</h1><p>one\n two<br>three"
               "<p>four <b>bold</b><script>x('</p>')</script> five</p><div class='ad'>buy</div><ul class=comments><li>nice</ul></article><footer>end</footer>")
    plain = "<div>Shared words on every page of this host</div><p>Only {} is told here</p>"
    rows = [(1, "http://a.example/1", article), (2, None, None), (3, "http://b.example/1", plain.format("this")),
            (4, "http://b.example/2", plain.format("that")), (5, "http://c.example/", plain.format("that"))]
    got = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "A & B\none two three\nfour bold five", 2: "", 3: "Only this is told here", 4: "Only that is told here",
                   5: "Shared words on every page of this host\nOnly that is told here"}


def test_benchmark_texts_are_found_with_replaced_words(spark):
    item = [f"q{i}" for i in range(30)]
    replaced = [w if i not in (5, 14, 22) else "other" for i, w in enumerate(item)]
    filler = [f"f{i}" for i in range(50)]
    docs = {1: filler + item + filler, 2: filler + replaced, 3: filler + item[:8] + filler, 4: filler, 5: ["S1", "s2", "s3", "s4", "s5", "s6"], 6: item[10:26]}
    rows = spark.createDataFrame([(i, " ".join(w)) for i, w in docs.items()] + [(7, None)], "doc_id long, text string")
    items = spark.createDataFrame([(10, " ".join(item)), (11, "s1 s2 S3 s4 s5 s6"), (12, None), (13, "f1 f2")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.first_word, r.n_words, r.n_equal) for r in decontamination.benchmark_matches(rows, items).collect()}
    assert got == {(1, 10): (50, 30, 30), (2, 10): (50, 30, 27), (5, 11): (0, 6, 6), (6, 10): (0, 16, 16)}


def test_languages_of_held_out_texts(spark):
    sounds = {"xx": "kato miru sano teki", "yy": "bließ grunz schtolf örk"}
    rows = [(i, " ".join(sounds[name].split()[(i * k) % 4] for k in range(1, 9)), name) for i in range(200) for name in sounds]
    docs = spark.createDataFrame([(i, text, name) for i, (_, text, name) in enumerate(rows)] + [(900, "12 #", "xx"), (901, None, None)],
                                 "doc_id long, text string, lang string")
    got = language.predict_languages(docs, language.model_of(docs)).where(language.held_out() | (F.col("doc_id") >= 900)).collect()
    assert all(r.lang_pred == (r.lang if r.doc_id < 900 else "und") and 0 <= r.score <= 1 for r in got) and len(got) > 50
    nothing = language.predict_languages(docs, language.model_of(docs.limit(0)))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}


def test_tool_calls_are_ordered_checked_and_serialised(spark):
    # Made-up calls: a chain, a circle, and arguments with every kind of fault.
    calls = [(1, "c", 5, "find", '{"n": 1, "q": "x"}', "b"), (1, "a", 1, "find", '{"q":"é"}', None), (1, "b", 3, "find", '{"q":1}', "a"),
             (1, "b", 4, "find", "{}", None), (2, "x", 1, "find", "[1]", "y"), (2, "y", 2, "lost", '{"q":"x"}', "x"), (2, "z", 3, "find", '{"q":', "gone")]
    calls = spark.createDataFrame(calls, "conversation long, call_id string, turn long, name string, arguments string, after string")
    results = spark.createDataFrame([(1, "a", 2, 'say "hi"'), (3, "a", 2, "other")], "conversation long, call_id string, turn long, content string")
    schemas = spark.createDataFrame([("find", [("q", "string", True), ("n", "integer", False)])], "name string, fields array<struct<name:string,type:string,required:boolean>>")
    got = {r.call_id: r for r in tool_calls.link_tool_calls(calls, results, schemas).collect()}
    assert {i: (r.depth, r.valid, r.answered) for i, r in got.items()} == {
        "a": (0, True, True), "b": (1, False, False), "c": (2, True, False), "x": (None, False, False), "y": (None, False, False), "z": (0, False, False)}
    assert got["c"].json == '{"arguments":{"n":1,"q":"x"},"id":"c","name":"find","result":null}'
    assert json.loads(got["a"].json)["result"] == 'say "hi"' and json.loads(got["z"].json)["arguments"] == '{"q":'


def test_archives_round_trip_and_store_equal_payloads_once(spark, out_dir):
    long = "<p>é\r\n\r\nWARC/1.1</p>" * 60
    pages = {1: long, 2: long, 3: "short", 4: "short", 5: None, 6: long + "x"}
    rows = spark.createDataFrame([(i, f"http://a.example/{i} b", html) for i, html in pages.items()], "page_id long, url string, html string")
    rows.write.parquet(f"{out_dir}/pages.parquet")
    got = {r.page_id: tuple(r)[1:] for r in warc.archived_pages(spark, out_dir).collect()}
    for i, html in pages.items():
        data = (html or "").encode()
        assert got[i] == (len(data), hashlib.sha1(data).hexdigest(), *(("revisit", 2) if i == 1 else ("response", None)))
