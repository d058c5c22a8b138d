"""Applying an order change feed (INSERT/UPDATE/DELETE full images) to an orders table.

Changes apply per order in order of ``(changed_at, change_id)``.  The stored
target keeps, per order, its latest applied change including deletes (as
tombstones), so a batch that carries an older change (a replay, or a change
that arrived late) can never override a newer one: applying the feed in any
split into consecutive batches gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partylake.session import new_work_dir
from partylake.sources.tables import read_table

ORDER_COLUMNS = ["customer_id", "order_date", "amount", "status"]


def latest_change(changes: DataFrame) -> DataFrame:
    """Per order, its latest change by (changed_at, change_id); replayed copies collapse."""
    ranked = F.struct("changed_at", "change_id", "change_op", *ORDER_COLUMNS)
    return (changes.groupBy("order_id").agg(F.max(ranked).alias("c"))
            .select("order_id", "c.*"))


def apply_batch(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """New target state: per order, the later of its stored and its batch change."""
    incoming = latest_change(batch)
    if target is None:
        return incoming
    both = target.unionByName(incoming)
    return latest_change(both)


def existing_orders(state: DataFrame) -> DataFrame:
    """Orders whose latest change is an INSERT or UPDATE."""
    return state.where(F.col("change_op") != "DELETE").select("order_id", *ORDER_COLUMNS)


def cdc_apply(spark: SparkSession, base_dir: str) -> DataFrame:
    """The orders table after applying the change feed batch by batch (one batch per quarter)."""
    feed = read_table(spark, base_dir, "order_changes")
    starts = feed.where("changed_at IS NOT NULL").select(F.date_trunc("quarter", "changed_at").alias("start")).distinct()
    quarters = starts.select("start", (F.col("start") + F.expr("INTERVAL 3 MONTHS")).alias("end")).orderBy("start").collect()
    root = new_work_dir(spark, "cdc_apply")
    target = None
    for i, quarter in enumerate(quarters):
        # Plain bounds on the column let the scan skip the other quarters.
        batch = feed.where((F.col("changed_at") >= F.lit(quarter["start"])) & (F.col("changed_at") < F.lit(quarter["end"])))
        path = f"{root}/target_{i}"
        apply_batch(target, batch).write.mode("overwrite").parquet(path)
        target = spark.read.parquet(path)
    if target is None:
        return latest_change(feed).transform(existing_orders)
    return existing_orders(target)
