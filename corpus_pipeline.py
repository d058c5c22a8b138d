"""Prepares a training corpus: filter by quality, remove repeats, keep benchmarks out, mix the sources.

Each stage takes (spark, docs, base_dir) and returns documents again; its
result is stored before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partylake.llm import decontaminate, lines, mixing, neardup, quality
from partylake.session import new_work_dir
from partylake.sources.sinks import stored
from partylake.sources.tables import read_table


def _with_length(docs: DataFrame) -> DataFrame:
    """Brings ``n_chars``, where there is one, up to date with the text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def _packed(docs: DataFrame, *needed: str) -> DataFrame:
    """The columns that an operator needs; the others lie in ``row``, where its result columns can't replace them."""
    return docs.select(*needed, F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"))


def _unpacked(found: DataFrame, columns: list[str]) -> DataFrame:
    return found.select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in columns])


def good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops the documents that the ranking learnt from ``labels`` scores below its threshold.

    Null and empty texts are scored like others, repeated rows alike.  Without
    labels of both kinds every document stays.
    """
    model = quality.learn_quality(docs, read_table(spark, base_dir, "labels"))
    return docs.where(model.score(F.col("text")) >= 0.5)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cuts passages of lines that an earlier document has; a document of nothing else goes.

    Null and empty texts stay; rows that repeat an ID and its text are treated alike.
    """
    left = lines.dedup_lines(_packed(docs, "doc_id", "text")).where((F.col("n_removed") == 0) | (F.length(F.trim("text")) > 0))
    return _with_length(_unpacked(left, docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps one row of each group of near-duplicates: that with the smallest ID, or any if none has one."""
    rows = stored(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")), "keyed_rows")
    groups = neardup.near_duplicates(rows.select(F.col("key").alias("doc_id"), "row.text")).withColumnRenamed("doc_id", "key")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key"))
    kept = rows.select("key", "row.doc_id").join(groups, "key").groupBy("component_id").agg(first.alias("first")).select("first.key")
    return rows.join(kept, "key", "left_semi").select("row.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops the documents that hold passages of ``benchmark``; null and empty texts hold none."""
    found = decontaminate.decontaminate(_packed(docs, "doc_id", "text"), read_table(spark, base_dir, "benchmark"))
    return _unpacked(found.where(F.size("item_ids") == 0), docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Takes each source up to its share of words; a document comes once per ``pass`` over its source.

    Texts without words, null ones too, add nothing to the mix and are left
    out.  An existing column ``pass`` is replaced.
    """
    mixed = mixing.mixed_texts(_packed(docs, "doc_id", "text", "source"))
    kept = [c for c in docs.columns if c != "pass"]
    return _with_length(_unpacked(mixed.withColumn("row", F.col("row").withField("pass", F.col("pass"))), [*kept, "pass"]))


STAGES = [
    ("quality classifier", good_quality),
    ("line dedup", without_repeated_lines),
    ("near dedup", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("source mixing", mixed_sources),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read_table(spark, base_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
