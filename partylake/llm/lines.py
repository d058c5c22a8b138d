"""Removes passages of lines that appeared in an earlier document or earlier in the same one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partylake.llm import rows


def dedup_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, plus ``n_lines`` and ``n_removed``.

    Every run of ``window`` consecutive lines is hashed.  A run that also
    starts earlier (smaller ``doc_id``, or same document and earlier line) is
    covered; the lines under any covered run go, overlaps merged.  Runs of
    blank lines only never count.  Texts of fewer lines, empty and null texts
    stay as they are.  Rows that repeat an ID and its text count as one
    document and are treated alike; null IDs come first.  Existing columns
    ``n_lines`` and ``n_removed`` are replaced.
    """
    lines = F.split("text", "\n", -1)
    split = docs.select(rows.row_key(F.col("doc_id"), F.col("text")).alias("key"), lines.alias("lines")) \
        .where(F.size("lines") >= window)
    shifted = F.arrays_zip(*[F.slice("lines", F.lit(i + 1), F.size("lines") - (window - 1)).alias(f"l{i}")
                             for i in range(window)])
    run = [F.col("run")[f"l{i}"] for i in range(window)]
    runs = (split.select("key", F.posexplode(shifted).alias("pos", "run"))
            .where(F.length(F.btrim(F.concat(*run))) > 0)
            .select(F.struct("key", "pos").alias("at"), F.xxhash64(*run).alias("h1"), F.hash(*run).alias("h2")))
    first = (runs.groupBy("h1", "h2").agg(F.min("at").alias("first"), F.max("at").alias("last"))
             .where(F.col("first") != F.col("last")).drop("last"))
    covered = (runs.join(first, ["h1", "h2"]).where(F.col("at") != F.col("first"))
               .select(F.col("at.key").alias("key"), F.col("at.pos").alias("pos"))
               .groupBy("key").agg(F.collect_set("pos").alias("starts")))
    gone = F.flatten(F.transform("starts", lambda p: F.sequence(p, p + (window - 1))))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("gone"))
    packed = docs.select(F.struct("*").alias("row"), rows.row_key(F.col("doc_id"), F.col("text")).alias("key"))
    joined = (packed.join(covered.select("key", gone.alias("gone")), "key", "left")
              .withColumn("lines", F.split("row.text", "\n", -1))
              .withColumn("kept", F.when(F.col("gone").isNotNull(), kept)))
    text = F.when(F.col("kept").isNull(), F.col("row.text")).otherwise(
        F.array_join(F.transform("kept", lambda i: F.get("lines", i)), "\n"))
    columns = [(text if c == "text" else F.col("row")[c]).alias(c)
               for c in docs.columns if c not in ("n_lines", "n_removed")]
    n_lines = F.coalesce(F.size("lines"), F.lit(0))
    return joined.select(*columns, F.when(F.col("row.text").isNull(), 0).otherwise(n_lines).cast("long").alias("n_lines"),
                         F.coalesce(F.size("lines") - F.size("kept"), F.lit(0)).cast("long").alias("n_removed"))
