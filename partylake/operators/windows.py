"""Window analytics: ordered row numbers that survive a hot key.

``ordered_row_number`` numbers the rows of each key 1, 2, ... in a fixed
order.  A plain ``row_number()`` window puts every row of a key into one
task; here the data is range-partitioned on the whole sort key instead, so a
key holding a large share of the rows spreads over several ranges.  Rows are
numbered per key and range, and each key gets the count of its rows in earlier
ranges added.  Only keys that cross a range boundary need such an
offset, so the offset table has at most one row per range and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partylake.operators.codes import bounded_broadcast
from partylake.sources.sinks import stored


def ordered_row_number(df: DataFrame, key: str, order: list[Column], name: str = "n",
                       partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... within each ``key`` in the order ``order`` (skew-safe).

    The numbering depends only on the data, never on file or partition
    layout, as long as ``order`` fully orders the rows of a key.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Stored, so that a row keeps its range however often it is read.
    ranged = stored(df.repartitionByRange(n, F.col(key).asc_nulls_first(), *order)
                    .withColumn("_range", F.spark_partition_id()), "ranges")
    before = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_range", key).agg(F.count("*").alias("_rows"))
               .withColumn("_offset", F.sum("_rows").over(before)).where("_offset > 0")
               .select(F.col("_range").alias("_at"), F.col(key).alias("_of"), "_offset"))
    numbered = ranged.withColumn("_n", F.row_number().over(Window.partitionBy("_range", key).orderBy(*order)))
    same = (F.col("_range") == F.col("_at")) & F.col(key).eqNullSafe(F.col("_of"))
    joined = numbered.join(bounded_broadcast(offsets, n), same, "left")
    return joined.select(*df.columns, (F.col("_n") + F.coalesce("_offset", F.lit(0))).alias(name))
