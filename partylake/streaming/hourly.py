"""Hour-by-hour report of what a change feed did to the orders table.

The latest change of an order within an hour is its state after that hour, and
its latest change of an earlier hour the state before.  A run reads only the
hours after the recorded progress, compares each with the state before it and
stores its report rows and every touched order's latest change in a folder of
its own.  The progress row written last makes that folder count: after a stop
the hours of an unfinished run are simply processed again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partylake.operators.aggregates import MONEY, money
from partylake.session import new_work_dir
from partylake.sources.sinks import path_exists
from partylake.sources.tables import read_table
from partylake.streaming.cdc import ORDER_COLUMNS, latest_change

PROGRESS = "next_hour timestamp, orders string, report string"
HOUR = dt.timedelta(hours=1)


def _utc_micros(micros: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def _progress(spark: SparkSession, root: str) -> list:
    """The finished runs in order: the first hour after each and its folders."""
    if not path_exists(spark, f"{root}/progress"):
        return []
    rows = spark.read.schema(PROGRESS).parquet(f"{root}/progress")
    return rows.select(F.unix_micros("next_hour").alias("next"), "orders", "report").orderBy("next").collect()


def hourly_changes(changes: DataFrame, before: DataFrame | None) -> DataFrame:
    """``hour, created, modified, removed, amount_change`` of ``changes`` against the orders ``before``.

    ``before`` holds each order's latest earlier change.  Work undone within
    an hour does not count.
    """
    state = F.struct("changed_at", "change_id", "change_op", *ORDER_COLUMNS)
    hour = F.timestamp_seconds(F.floor(F.unix_micros("changed_at") / 3_600_000_000) * 3600)
    states = changes.groupBy("order_id", hour.alias("hour")).agg(F.max(state).alias("now"))
    if before is not None:
        touched = before.join(changes.select("order_id").distinct(), "order_id", "left_semi")
        states = states.unionByName(touched.select("order_id", F.lit(None).cast("timestamp").alias("hour"), state.alias("now")))
    moves = (states.withColumn("old", F.lag("now").over(Window.partitionBy("order_id").orderBy(F.col("hour").asc_nulls_first())))
             .where("hour IS NOT NULL"))
    was, is_there = (F.coalesce(F.col(c)["change_op"] != "DELETE", F.lit(False)) for c in ("old", "now"))
    differs = ~F.struct(*[F.col("old")[c] for c in ORDER_COLUMNS]).eqNullSafe(F.struct(*[F.col("now")[c] for c in ORDER_COLUMNS]))

    def amount(there, row):
        return F.when(there, F.coalesce(money(F.col(row)["amount"]), F.lit(0))).otherwise(F.lit(0)).cast(MONEY)

    return (moves.groupBy("hour").agg(
        F.count_if(is_there & ~was).alias("created"), F.count_if(is_there & was & differs).alias("modified"),
        F.count_if(was & ~is_there).alias("removed"),
        F.sum(amount(is_there, "now") - amount(was, "old")).cast(MONEY).alias("amount_change"))
        .where("created + modified + removed > 0"))


def run_hours(spark: SparkSession, feed: DataFrame, root: str, until: dt.datetime | None = None) -> bool:
    """Processes the hours not yet reported that end at or before ``until`` (default: all); False if none has changes."""
    done = _progress(spark, root)
    pending = feed.where(F.col("changed_at").isNotNull())
    if done:
        pending = pending.where(F.col("changed_at") >= F.lit(_utc_micros(done[-1]["next"])))
    if until is not None:
        pending = pending.where(F.col("changed_at") < F.lit(until))
    last = pending.agg(F.max(F.unix_micros("changed_at"))).first()[0]
    if last is None:
        return False
    next_hour = _utc_micros(last // 3_600_000_000 * 3_600_000_000) + HOUR
    before = spark.read.parquet(done[-1]["orders"]) if done else None
    folder = new_work_dir(spark, "hourly_run")
    hourly_changes(pending, before).write.parquet(f"{folder}/report")
    latest = latest_change(pending)
    (latest if before is None else latest_change(before.unionByName(latest))).write.parquet(f"{folder}/orders")
    row = spark.createDataFrame([(next_hour, f"{folder}/orders", f"{folder}/report")], PROGRESS)
    row.coalesce(1).write.mode("append").parquet(f"{root}/progress")
    return True


def report(spark: SparkSession, root: str) -> DataFrame:
    """The report rows of all finished runs."""
    folders = [r["report"] for r in _progress(spark, root)]
    schema = f"hour timestamp, created bigint, modified bigint, removed bigint, amount_change {MONEY}"
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def hourly_order_changes(spark: SparkSession, base_dir: str, runs: int = 3) -> DataFrame:
    """Orders created, modified and removed per hour, kept up to date by several runs over the change feed."""
    feed = read_table(spark, base_dir, "order_changes")
    root = new_work_dir(spark, "hourly_order_changes")
    first, last = feed.agg(F.min(F.unix_micros("changed_at")), F.max(F.unix_micros("changed_at"))).first()
    if first is not None:
        start = _utc_micros(first // 3_600_000_000 * 3_600_000_000)
        hours = (last - first) // 3_600_000_000 + 1
        for n in range(1, runs):
            run_hours(spark, feed, root, until=start + n * (hours // runs) * HOUR)
        run_hours(spark, feed, root)
    return report(spark, root)
