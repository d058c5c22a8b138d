"""Removal of repeated strings against a brute-force search."""

from __future__ import annotations

import random

import numpy as np
import pytest

from partylake.llm import repeats


def brute_force(data, length):
    seen, out = set(), {}
    for doc_id, text in sorted(data):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for i in range(len(raw) - length + 1):
            if raw[i:i + length] in seen:
                gone[i:i + length] = True
            seen.add(raw[i:i + length])
        out[doc_id] = bytes(b for b, g in zip(raw, gone) if not g)
    return out


@pytest.mark.parametrize("length, block, batch", [(100, 1 << 20, 10_000), (40, 3000, 7), (10, 500, 50)])
def test_equals_brute_force(spark, monkeypatch, length, block, batch):
    monkeypatch.setattr(repeats, "BLOCK", block)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    rng = random.Random(length)
    word = lambda: rng.choice(["ä", "the", "of", "and", "ti", "ons", "re", "\n"]) + rng.choice(" abc")
    text = lambda n: "".join(word() for _ in range(n))
    passages = [text(rng.randint(10, 90)) for _ in range(6)]
    data = [(i, text(rng.randint(0, 60)) + rng.choice([*passages, passages[0], passages[0], ""]) + text(rng.randint(0, 60))) for i in range(150)]
    data += [(200, None), (201, ""), (202, "x" * 500), (203, "ab" * 300), (204, data[3][1]), (205, data[3][1]), (206, "x" * length)]
    rng.shuffle(data)
    df = spark.createDataFrame([(i, t, "k") for i, t in data], "doc_id long, text string, block string").repartition(4)
    try:
        got = {r.doc_id: r for r in repeats.remove_repeats(df, length).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = brute_force(data, length)
    assert {i: bytes(r.kept) for i, r in got.items()} == want
    assert all(r.n_bytes - sum(b - a for a, b in r.removed) == len(r.kept) for r in got.values())


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
