"""Texts rearranged for infilling, against plain string cutting over small made-up rows."""

from __future__ import annotations

import hashlib
import re

import pytest

from tallyworks.llm.infilling import fill_in_middle, infilling_documents, read_texts, store_texts

SCHEMA = "doc_id long, text string, frames string"


def rearranged(doc_id: int | None, text: str | None, seed: int = 7) -> tuple:
    """Lines, form, characters of prefix and middle, and the new text."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    code = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(code[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("frame_bytes", [5, 64, 1 << 16])
def test_new_texts_match_plain_cutting(spark, frame_bytes):
    odd = [None, "", "\n", "\n\n\n", "one line", "é\n😀 two\nthree", "a <P> b\nc", "<P\n><S\n", "\r\nx\ry\n", "<P", ">\n<M"]
    texts = odd + [f"zeile {i} ü\n" * (i % 13) + "end" * (i % 3) for i in range(80)] + ["same\ntext\n"] * 3
    rows = [(i, text, "clash") for i, text in enumerate(texts)] + [(None, "no id\nat all", "clash"), (4, "one line", "clash")]
    stored = store_texts(spark.createDataFrame(rows, SCHEMA), frame_bytes=frame_bytes)
    moved = fill_in_middle(stored)
    got = sorted((str(r.doc_id), r.n, r.form, r.prefix_chars, r.middle_chars) for r in moved.collect())
    assert got == sorted((str(i), *rearranged(i, text)[:4]) for i, text, _ in rows)
    found = sorted((str(r.doc_id), r.text, r.restored) for r in read_texts(moved).collect())
    assert found == sorted((str(i), rearranged(i, text)[4], text or "") for i, text, _ in rows)


def test_seed_and_share_choose_what_is_moved(spark):
    stored = store_texts(spark.createDataFrame([(i, "a\nb\nc\nd\n", "") for i in range(200)], SCHEMA))
    forms = lambda **settings: [r.form for r in fill_in_middle(stored, **settings).sort("doc_id").collect()]
    assert set(forms(moved_percent=0)) == {"plain"} and forms(seed=1) != forms(seed=2)
    assert 60 < forms(moved_percent=50).count("plain") < 140 and set(forms(suffix_first_percent=100)) == {"spm"}


def test_digests_of_a_very_long_text_and_an_empty_table(spark, out_dir):
    text = "long line without end " * 20_000 + "\n" + "short\n" * 50_000
    spark.createDataFrame([(3, text, "")], SCHEMA).write.parquet(f"{out_dir}/documents.parquet")
    row = infilling_documents(spark, out_dir).first()
    assert (row.output_sha256, row.restored_sha256) == tuple(
        hashlib.sha256(x.encode()).hexdigest() for x in (rearranged(3, text)[4], text))
    assert fill_in_middle(store_texts(spark.createDataFrame([], SCHEMA))).count() == 0
