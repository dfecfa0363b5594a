"""Text scores against a plain model that walks every context, over small made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyworks.llm.text_scores import score_texts

SCHEMA = "doc_id long, text string, score string"


def texts() -> list[str | None]:
    rng = random.Random(11)
    syllables = ["ta", "ri", "no", "Xe", "é", "日"]
    word = lambda: "".join(rng.choice(syllables) for _ in range(rng.randint(1, 4)))
    made = [" ".join(word() for _ in range(rng.randint(1, 60))) for _ in range(60)]
    return [None, "", " \n", "\x00", "ta ta", "TA ta", *made, made[0], "never seen: ~#%"]


def plain_scores(rows: list[tuple[str | None, bool]], order: int) -> list[float]:
    after: dict[bytes, Counter] = defaultdict(Counter)
    padded = [b"\xff" * order + (text or "").encode() + b"\xff" for text, _ in rows]
    for data, (_, learnt) in zip(padded, rows):
        for i in range(order, len(data) if learnt else 0):
            for size in range(order + 1):
                after[data[i - size:i]][data[i]] += 1

    def chance(data: bytes, i: int) -> float:
        excluded: set[int] = set()
        found = 1.0
        for size in range(order, -1, -1):
            seen = {x: n for x, n in after.get(data[i - size:i], {}).items() if x not in excluded}
            if data[i] in seen:
                return found * (2 * seen[data[i]] - 1) / (2 * sum(seen.values()))
            if seen:
                found *= len(seen) / (2 * sum(seen.values()))
                excluded |= seen.keys()
        return found / (256 - len(excluded))

    return [sum(math.log10(chance(data, i)) for i in range(order, len(data))) for data in padded]


@pytest.mark.parametrize("order, block_bytes", [(2, 1 << 22), (4, 60), (4, 1 << 22), (7, 700)])
def test_scores_match_a_plain_model(spark, order, block_bytes):
    rows = [(i, text, "clash") for i, text in enumerate(texts())]
    learnt = [i % 4 != 1 for i, _, _ in rows]
    got = score_texts(spark.createDataFrame(rows, SCHEMA), F.col("doc_id") % 4 != 1, order=order, block_bytes=block_bytes).sort("doc_id").collect()
    assert [r.score for r in got] == pytest.approx(plain_scores([(text, x) for (_, text, _), x in zip(rows, learnt)], order), rel=1e-5)
    tokens = [[re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")] + [None] for _, text, _ in rows]
    count = Counter(w for words, x in zip(tokens, learnt) if x for w in words)
    total = sum(count.values())
    base = [sum(math.log10((count[w] + 0.5) / (total + 0.5 * (len(count) + 1))) for w in words) for words in tokens]
    assert [r.base_score for r in got] == pytest.approx(base)
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in got] == [(len(w), sum(count[x] > 0 for x in w), total) for w in tokens]


def test_nothing_learnt_and_an_empty_table(spark):
    docs = spark.createDataFrame([(None, "ab", ""), (None, "ab", ""), (1, None, "")], SCHEMA)
    got = score_texts(docs, F.lit(None).cast("boolean")).collect()
    assert sorted(r.score for r in got) == pytest.approx([-3 * math.log10(256)] * 2 + [-math.log10(256)])
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0
