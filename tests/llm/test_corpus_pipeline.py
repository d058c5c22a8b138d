"""Stages of the corpus pipeline."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

#: Columns that operators also use for their results, and the values that must survive.
OWN = dict(n_lines=-1, n_removed=-2, item_ids="own", size=-3, target=-4.0, taken=-5, key="k", n_chars=0)


def _sentence(rng, n=60):
    return " ".join("".join(rng.choice("abcdefghijklmnoprstuvw") for _ in range(rng.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Documents 1-60 are clean, 101-130 are noise; the others are what the later stages must find."""
    rng, folder = random.Random(4), str(tmp_path_factory.mktemp("corpus"))
    texts = {i: _sentence(rng) for i in range(1, 61)}
    noise = {i: "".join(rng.choice("#$%&*@!~^ ") for _ in range(300)) for i in range(101, 131)}
    passage = "\n".join(_sentence(rng, 12) for _ in range(3))
    question = _sentence(rng, 20)
    planted = {201: texts[1] + " again", 202: f"{texts[2][:40]}\n{passage}", 203: f"{_sentence(rng)}\n{passage}\nlast",
               204: f"{_sentence(rng)} {question.upper()} {_sentence(rng, 9)}"}
    rows = [(i, text, "web", *OWN.values()) for i, text in {**texts, **noise, **planted}.items()]
    kinds = ("doc_id long, text string, source string, n_lines long, n_removed long, item_ids string, size long, target double, "
             "taken long, key string, n_chars long")
    tables = {"documents": spark.createDataFrame(rows, kinds),
              "labels": spark.createDataFrame([(i, int(i < 100)) for i in (*texts, *noise)], "doc_id long, quality int"),
              "benchmark": spark.createDataFrame([(1, question), (2, None)], "item_id long, text string")}
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder, {**texts, **planted}, passage


def test_every_stage_takes_effect_in_the_run(spark, corpus):
    folder, texts, passage = corpus
    left = {r["doc_id"]: r.asDict() for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(left) == set(texts) - {201, 204}  # no noise, no near copy, no benchmark passage
    want = {**texts, 203: texts[203].replace(passage + "\n", "")}
    for i, row in left.items():
        assert row["text"] == want[i] and row["pass"] == 1
        assert {c: row[c] for c in OWN} == {**OWN, "n_chars": len(want[i])}


def test_stages_keep_columns_and_odd_rows(spark, corpus):
    folder, *_ = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(1)
    odd = docs.selectExpr("CAST(NULL AS BIGINT) doc_id", "CAST(NULL AS STRING) text", *docs.columns[2:]).union(
        docs.selectExpr("5L", "''", *docs.columns[2:]))
    for stage in (corpus_pipeline.without_repeated_lines, corpus_pipeline.one_of_each_group, corpus_pipeline.without_benchmarks):
        left = stage(spark, odd, folder)
        assert left.columns == docs.columns and left.count() == 2
        assert stage(spark, odd.limit(0), folder).count() == 0
    assert corpus_pipeline.good_quality(spark, odd.limit(0), folder).count() == 0
    assert corpus_pipeline.mixed_sources(spark, odd, folder).count() == 0


def test_one_row_of_each_group_stays(spark):
    one, two, three = (" ".join(f"{x}{i}" for i in range(40)) for x in "abc")
    rows = [(5, one), (5, one), (3, one + " more"), (None, one), (None, two), (None, two), (7, three), (7, "another text of the same ID")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted(map(str, map(tuple, left.collect()))) == sorted(map(str, [rows[2], rows[4], rows[6], rows[7]]))
