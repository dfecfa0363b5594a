"""Repeated passages, near duplicates and shards against brute force over small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyworks.llm.components import connected_components
from tallyworks.llm.repeated_passages import cut_repeated_passages
from tallyworks.llm.sharding import deal_into_shards
from tallyworks.llm.similar_documents import group_similar

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, n_words string"


def corpus(seed: int = 7) -> list[tuple]:
    """Made-up texts: copies, near copies, shared passages, short, empty, null and odd ones."""
    rng = random.Random(seed)
    words = [f"w{i}é" if i % 7 == 0 else f"W{i}" for i in range(400)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, base = text(30), text(120).split()
    texts = ["", None, " \n\t", "one two", "ONE two", "one two three", "\x1c lone", text(13), text(3000)]
    texts += [text(rng.randint(5, 80)) + "\n" + passage + "  " + text(rng.randint(0, 40)) for _ in range(12)]
    for changes in range(40):  # more near copies than one step compares at once
        near = list(base)
        for _ in range(changes % 8):
            near[rng.randrange(len(near))] = rng.choice(words)
        texts.append(" ".join(near))
    texts += texts[9:14]
    return [(i * 3, x, "clash") for i, x in enumerate(texts)]


@pytest.mark.parametrize("block_bytes", [1 << 22, 2000])
def test_cut_passages_match_brute_force(spark, block_bytes):
    rows = corpus()
    got = {r.doc_id: r for r in cut_repeated_passages(spark.createDataFrame(rows, SCHEMA), block_bytes=block_bytes).collect()}
    first: dict[tuple, int] = {}
    for i, text, _ in rows:
        words = WORD.findall(text or "")
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k:k + 13]), i)
    assert len(got) == len(rows)
    for i, text, _ in rows:
        words = WORD.findall(text or "")
        gone = {k + j for k in range(len(words) - 12) if first[tuple(words[k:k + 13])] < i for j in range(13)}
        assert (got[i].n_words, got[i].n_removed) == (len(words), len(gone))
        assert WORD.findall(got[i].text or "") == [w for k, w in enumerate(words) if k not in gone]
        assert gone or got[i].text == text


@pytest.mark.parametrize("block_bytes", [1 << 23, 2000])
def test_groups_match_brute_force(spark, block_bytes):
    rows = corpus() + [(None, "no id here at all", "clash")]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in group_similar(spark.createDataFrame(rows, SCHEMA), block_bytes=block_bytes).collect()}
    sets = {}
    for i, text, _ in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets if i is not None}
    for _ in group:
        for i in group:
            for j in group:
                if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                    group[i] = group[j] = min(group[i], group[j])
        if all(group[group[i]] == group[i] for i in group):
            break
    assert got == {i: (len(sets[i]), group.get(i)) for i in sets}


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert cut_repeated_passages(none).count() == group_similar(none).count() == deal_into_shards(none).count() == 0


def test_components_of_a_long_path_a_star_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5), (None, 3), (1, 2), (2, 1)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {1: 1, 2: 1, 7: 7} | {i: 100 for i in range(100, 161)} | {i: 7 for i in range(200, 260)}


def test_shards_hold_equal_texts_together_and_even_loads(spark):
    rows = [(i, f"text {i}" * (1 + i % 5), "x") for i in range(600)] + [(i, "one text of many rows", "x") for i in range(600, 700)] + [(None, None, "x"), (1, None, "x")]
    got = deal_into_shards(spark.createDataFrame(rows, SCHEMA), shards=8).collect()
    loads, slots, place = Counter(), {}, {}
    for row in got:
        loads[row.shard] += row["size"]
        slots.setdefault(row.shard, []).append(row.slot)
        assert place.setdefault((row.text_crc32, row["size"]), row.shard) == row.shard
    assert len(got) == len(rows) and set(loads) == set(range(8))
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert max(loads.values()) < 1.3 * sum(loads.values()) / 8
