"""Token links against brute force over small made-up texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyworks.llm.alignment import LinkTable, PairNumbers, TokenizerPair, align_tokens, encode_both

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def tokenizers() -> TokenizerPair:
    return TokenizerPair.load(*FILES)


def brute_force(texts: list[str | None], tokenizers: TokenizerPair) -> list[tuple]:
    """Counts and group digests of all texts, token by token, by the tokenizers' own libraries."""
    first, second = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    spelt = tokenizers.token_bytes()
    texts_links, rows = [], []
    for text in texts:
        ids = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        if any(b"".join(s[i] for i in side) != (" " + (text or "")).encode() for s, side in zip(spelt, ids)):
            ids = ([], [])
        ends = [{sum(len(s[i]) for i in side[:k + 1]): k for k in range(len(side))} for s, side in zip(spelt, ids)]
        shared = sorted(ends[0].keys() & ends[1].keys())
        texts_links.append([(ids[0][ends[0][x]], ids[1][ends[1][x]]) for x in shared])
        groups, at = [], [0, 0]
        for x in shared:
            stop = [ends[0][x] + 1, ends[1][x] + 1]
            groups.append("|".join(",".join(map(str, side[a:b])) for side, a, b in zip(ids, at, stop)))
            at = stop
        rows.append((len(ids[0]), len(ids[1]), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    count = Counter(pair for links in texts_links for pair in links)
    best = Counter()
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    return [(*row[:3], len(links), sum(count[x] == best[x[1]] for x in links), sum(count[x] for x in links), row[3])
            for row, links in zip(rows, texts_links)]


@pytest.mark.parametrize("slice_chars", [20, 1 << 18])
def test_links_match_brute_force(spark, tokenizers, slice_chars):
    texts = [None, "", " ", "  two  spaces ", "a▁b", "<|endoftext|> <s> </s> <0x41>", "日本語 😀 zażółć", "\n\ttab\r\n", "it's 42's",
             "plain words in a row " * 9, "plain words in a row " * 9, "x", "\x00 nul", "trailing  ", "é" * 50]
    docs = spark.createDataFrame([(i, text, b"clash") for i, text in enumerate(texts)] + [(None, "no id", b"")], "doc_id long, text string, a binary")
    found = align_tokens(encode_both(docs.repartition(5), tokenizers, slice_chars=slice_chars), LinkTable(*tokenizers.token_bytes()))
    got = [tuple(row)[1:] for row in found.sort(F.col("doc_id").asc_nulls_last()).collect()]
    assert got == brute_force([*texts, "no id"], tokenizers)


def test_an_empty_table_has_no_links(spark, tokenizers):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert align_tokens(encode_both(none, tokenizers), LinkTable(*tokenizers.token_bytes())).count() == 0


def test_pairs_are_numbered_without_gaps_and_others_are_not_found():
    keys = np.random.default_rng(3).integers(0, 2**40, 20_000).astype(np.uint64)
    numbers = PairNumbers(keys)
    assert sorted(numbers.find(np.unique(keys))) == list(range(len(np.unique(keys))))
    assert (numbers.find(np.arange(2**50, 2**50 + 1000)) == -1).all()
    assert len(PairNumbers(keys[:0]).find(keys)) == len(keys)
