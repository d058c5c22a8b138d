"""Top-k search, WARC archives and the quality ranking against brute force, round trips and held-out rows."""

from __future__ import annotations

import hashlib
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from partylake.llm import quality, queries, topk, warc
from partylake.session import new_work_dir
from partylake.sources.sinks import stored


@pytest.mark.parametrize("block", [2048, 16])
def test_top_k_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(topk, "BLOCK", block)
    monkeypatch.setattr(topk, "QUERIES", 3)
    monkeypatch.setattr(topk, "SHARDS", 3)
    monkeypatch.setattr(topk, "SHARD_BYTES", block * 100)
    rng = np.random.default_rng(1)
    data = [(i, [float(x) for x in rng.normal(size=8) * rng.choice([0.1, 1, 5])]) for i in range(300)]
    data += [(300 + i, data[7][1]) for i in range(40)]  # ties
    data += [(400, None), (401, [1.0, None]), (402, [math.nan]), (403, [math.inf]), (500, [2.0, -3.0])]
    df = spark.createDataFrame(data, "vec_id long, e array<float>").select("vec_id", topk.integer_vector(F.col("e")).alias("v"))
    got = topk.top_k(df, df.where("vec_id % 100 = 0")).collect()
    as_ints = {i: [math.floor(1024 * float(np.float32(x))) for x in v] for i, v in data if i < 400 or i == 500}
    want = []
    for q in (0, 100, 200, 300, 500):
        scores = sorted((-sum(a * b for a, b in zip(as_ints[q], v)), i) for i, v in as_ints.items() if i != q)[:10]
        want += [(q, n, i, -s) for n, (s, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, got)) == want
    assert topk.top_k(df.limit(0), df.limit(0)).count() == 0


def test_archives_read_back_whole(spark):
    big, rng = "<p>ä</p>" * 200, random.Random(2)
    data = [(1, "http://a/é b\n", big), (5, None, big), (3, "http://b", big), (4, "u", "short"), (6, "u", "short"), (7, "u", None),
            (8, "u", ""), (None, "u", big), (9, "u", "\r\n\r\n" + big + "x"), (5, None, big)]
    data += [(100 + i, f"http://c/{i}", "".join(rng.choice("ab\n") for _ in range(rng.randint(0, 3000)))) for i in range(50)]
    pages = spark.createDataFrame(data, "page_id long, url string, html string")
    index = stored(warc.write_archives(pages, new_work_dir(spark, "warc")), "index")
    got = warc.read_records(index).collect()
    assert len(got) == len(data)
    payload = {i: (h or "").encode() for i, _, h in data}
    for r in got:
        if r.page_id in (1, 3):
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("revisit", 5, b"")
        else:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, payload[r.page_id])
    one = warc.read_records(index.where("page_id = 9")).first()
    assert bytes(one.payload) == payload[9]
    assert {r.payload_digest for r in index.collect()} == {hashlib.sha1(p).hexdigest() for p in payload.values()}


def test_quality_ranks_held_out_documents(spark, root):
    base = os.path.join(root, "sf0.01")
    scores = queries.quality_scores(spark, base)
    labels = spark.read.parquet(f"{base}/labels.parquet")
    rows = scores.where("held_out").join(labels.select("doc_id", "quality"), "doc_id").collect()
    assert len(rows) > 50
    assert sum(r.predicted == r.quality for r in rows) / len(rows) >= 0.95
    assert scores.where("score IS NULL OR score < 0 OR score > 1").count() == 0


def test_quality_takes_any_text_and_no_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "a b " * 50_000), (3, "x"), (None, "y")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (2, 1)], "doc_id long, quality int")
    model = quality.learn_quality(docs, labels)
    assert [r[0] for r in docs.select(model.score(F.col("text"))).collect()] == [0.5] * 5


def test_search_with_very_large_components(spark):
    big = 10_000_000 * 1024
    data = {1: [big, 5], 2: [1, 7], 3: [-3, 2], 4: [0, -big]}
    df = spark.createDataFrame([(i, v) for i, v in data.items()], "vec_id long, v array<long>")
    want = {q: sorted((-sum(a * b for a, b in zip(data[q], v)), i) for i, v in data.items() if i != q) for q in data}
    got = topk.top_k(df, df).collect()
    assert {(r.query_id, r.rank, r.vec_id, r.score) for r in got} == {(q, n, i, -s) for q, f in want.items() for n, (s, i) in enumerate(f, 1)}
    with pytest.raises(Exception, match="above 2"):
        topk.top_k(df.union(spark.createDataFrame([(5, [big, 0])], df.schema)), df).collect()
