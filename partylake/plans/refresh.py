"""The weekly refresh: every new pull through bronze, the alias history and the gold table.

The tables lie in fixed places below one folder, so another session opens them
and goes on from there.  Each pull ends with a row in ``finished``, which also
names the folder of the gold table that replaced the one before; a pull without
that row is loaded again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partylake.plans import bronze, versions
from partylake.plans import history as H
from partylake.session import table_dir
from partylake.sources.sinks import path_exists

REPORT = "run_id string, bronze_rows bigint, added bigint, closed bigint, history_rows bigint, gold_rows bigint"


def finished(spark: SparkSession, root: str) -> DataFrame:
    """One row per finished pull, with the folder of its gold table."""
    schema = f"{REPORT}, gold string"
    return spark.read.schema(schema).parquet(f"{root}/finished") if path_exists(spark, f"{root}/finished") else spark.createDataFrame([], schema)


def gold_table(spark: SparkSession, root: str) -> DataFrame:
    """The gold table as the last finished pull left it."""
    last = finished(spark, root).agg(F.max_by("gold", "run_id")).first()[0]
    if last is None:
        raise ValueError(f"no pull has been refreshed in {root}")
    return spark.read.parquet(last)


def refresh(spark: SparkSession, base_dir: str, root: str) -> None:
    """Loads the pulls that ``root`` has not finished, in order; stops at one that fails its audit."""
    done = {r["run_id"] for r in finished(spark, root).select("run_id").collect()}
    pending = [s for s in H.load_stamps(spark, base_dir) if s["run_id"] not in done]
    if not pending:
        return
    store = H.HistoryStore(f"{root}/history")
    H.run_loads(spark, base_dir, store)
    loads = {r["run_id"]: r for r in H.list_runs(spark, store).where("published").collect()}
    published = {e["run_id"]: e for e in H.published_line(spark, store)}
    changes = {r["run_id"]: r for r in H.published_changes(spark, store).groupBy("run_id").agg(
        F.count_if(F.col("action") != "delete").alias("added"), F.count_if(F.col("action") == "delete").alias("closed")).collect()}
    for pull in pending:
        run = pull["run_id"]
        if run not in loads:
            return
        bronze.ingest(spark, base_dir, f"{root}/bronze", pulled_at=pull["pulled_at"])
        stored = bronze.bronze_counts(spark, f"{root}/bronze").where(F.col("extraction_timestamp") == pull["stamp"])
        gold = f"{root}/gold/{run}-{uuid.uuid4().hex[:8]}"
        active = H.active_rows(spark, store, published[run])
        versions.gold_rows(spark, base_dir, active, pull["pulled_at"]).write.parquet(gold)
        added, closed = (changes[run]["added"], changes[run]["closed"]) if run in changes else (0, 0)
        row = (run, stored.agg(F.sum("rows")).first()[0] or 0, added, closed, loads[run]["rows"], spark.read.parquet(gold).count(), gold)
        spark.createDataFrame([row], f"{REPORT}, gold string").coalesce(1).write.mode("append").parquet(f"{root}/finished")


def weekly_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Brings the named tables up to date and reports what each pull stored, added and closed."""
    root = table_dir(spark, "refresh", base_dir)
    refresh(spark, base_dir, root)
    return finished(spark, root).drop("gold")
