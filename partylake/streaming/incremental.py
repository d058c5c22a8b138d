"""Incremental per-customer results over a daily-loaded transaction log.

A run reads only the daily loads (UTC days of ``posted_at``) newer than the
recorded progress, drops transactions already counted (a retried copy may
arrive in a later load) and stores what each load adds to each customer.  Then
it records the loads one after the other; a load counts from that moment.  A
stop in between leaves the recorded loads in force, and the next run goes on
with the others: none skipped, none repeated.

The counted transaction IDs lie in buckets of their hash.  A run brings its new
rows to those buckets, so the IDs of earlier loads are read but never shuffled.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partylake.functions.keys import utc_date
from partylake.operators.aggregates import MONEY, money_sum
from partylake.session import new_work_dir
from partylake.sources.sinks import create_once, path_exists
from partylake.sources.tables import read_table

RESULTS = "customer_id bigint, transactions bigint, total_amount decimal(38,2), last_txn_date date"


@dataclass
class MergeState:
    """Where the results lie, and over how many buckets the counted IDs are spread.

    ``buckets`` must stay the same for a folder; a cluster wants at least as
    many as it has cores.
    """

    root: str
    buckets: int = 16

    @property
    def progress(self) -> str:
        return f"{self.root}/progress"

    def results(self, run: str) -> str:
        """What each load of the run adds to each customer; without a load, the results before the run."""
        return f"{self.root}/runs/{run}/results"


def _day_start(day: _dt.date) -> _dt.datetime:
    return _dt.datetime.combine(day, _dt.time(), _dt.timezone.utc)


def progress(spark: SparkSession, state: MergeState) -> tuple[_dt.date | None, str | None]:
    """The last load recorded and the run that processed it; nothing before the first one."""
    if not path_exists(spark, state.progress):
        return None, None
    folder = spark._jvm.org.apache.hadoop.fs.Path(state.progress)
    entries = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)
    loads = [name for name in (e.getPath().getName() for e in entries) if not name.startswith(".")]
    if not loads:
        return None, None
    return _dt.date.fromisoformat(max(loads)), spark.read.text(f"{state.progress}/{max(loads)}").first()[0]


def _counted(spark: SparkSession, state: MergeState) -> str:
    """Name under which this session knows the bucketed table of counted transaction IDs."""
    name, folder = f"counted_{uuid.uuid5(uuid.NAMESPACE_URL, state.root).hex}", f"{state.root}/counted".replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (transaction_id BIGINT, load_date DATE) USING parquet "
              f"CLUSTERED BY (transaction_id) INTO {state.buckets} BUCKETS LOCATION '{folder}'")
    spark.catalog.refreshTable(name)  # another session may have added files
    return name


def new_transactions(spark: SparkSession, pending: DataFrame, state: MergeState, last: _dt.date | None) -> DataFrame:
    """The pending transactions that no load up to ``last`` has counted, each in its earliest load."""
    first = (pending.where("customer_id IS NOT NULL").repartition(state.buckets, "transaction_id").groupBy("transaction_id")
             .agg(F.min(F.struct("load_date", "customer_id", "amount", "txn_date")).alias("row"))
             .select("transaction_id", "row.*"))
    if last is None:
        return first
    before = spark.table(_counted(spark, state)).where(F.col("load_date") <= F.lit(last)).select("transaction_id")
    return first.join(before.hint("merge"), "transaction_id", "left_anti")


def run_incremental(spark: SparkSession, log: DataFrame, state: MergeState, until: _dt.date | None = None) -> list[_dt.date]:
    """Processes every pending load up to ``until`` (default: all) and returns the loads that it recorded.

    ``log`` is the transaction log with its loads defined by ``posted_at``.
    If another run records one of the loads first, this one leaves the rest to it.
    """
    last, _ = progress(spark, state)
    # Bounds on the stored column reach the scan, which then skips the loads already processed.
    pending = log.where(F.col("posted_at").isNotNull())
    if last is not None:
        pending = pending.where(F.col("posted_at") >= F.lit(_day_start(last + _dt.timedelta(days=1))))
    if until is not None:
        pending = pending.where(F.col("posted_at") < F.lit(_day_start(until + _dt.timedelta(days=1))))
    pending = pending.withColumn("load_date", utc_date(F.col("posted_at")))
    dates = [r[0] for r in pending.select("load_date").distinct().orderBy("load_date").collect()]
    if not dates:
        return []
    run = uuid.uuid4().hex
    rows = f"{state.root}/runs/{run}/rows"
    new_transactions(spark, pending, state, last).write.parquet(rows)
    new = spark.read.parquet(rows)
    added = new.groupBy("load_date", "customer_id").agg(
        F.count("*").alias("transactions"), money_sum(F.col("amount")).alias("total_amount"), F.max("txn_date").alias("last_txn_date"))
    added.unionByName(current_results(spark, state), allowMissingColumns=True).write.parquet(state.results(run))
    new.select("transaction_id", "load_date").repartition(state.buckets, "transaction_id").write.insertInto(_counted(spark, state))
    for number, load in enumerate(dates):
        if not create_once(spark, f"{state.progress}/{load}", run):
            return dates[:number]
    return dates


def current_results(spark: SparkSession, state: MergeState) -> DataFrame:
    """Results per customer after the last recorded load."""
    last, run = progress(spark, state)
    if run is None:
        return spark.createDataFrame([], RESULTS)
    stored = spark.read.parquet(state.results(run)).where(F.col("load_date").isNull() | (F.col("load_date") <= F.lit(last)))
    return stored.groupBy("customer_id").agg(
        F.sum("transactions").alias("transactions"), F.sum("total_amount").cast(MONEY).alias("total_amount"),
        F.max("last_txn_date").alias("last_txn_date"))


def incremental_merge(spark: SparkSession, base_dir: str, runs_per_year: int = 4) -> DataFrame:
    """Per-customer results maintained by several incremental runs over the transaction log."""
    log = read_table(spark, base_dir, "transactions")
    state = MergeState(new_work_dir(spark, "incremental_merge"))
    bounds = log.agg(F.min(utc_date(F.col("posted_at"))), F.max(utc_date(F.col("posted_at")))).first()
    if bounds[0] is None:
        return spark.createDataFrame([], RESULTS)
    start, end = bounds
    span = (end - start).days + 1
    step = max(span // runs_per_year, 1)
    cut = start + _dt.timedelta(days=step - 1)
    while cut < end:
        run_incremental(spark, log, state, until=cut)
        cut = cut + _dt.timedelta(days=step)
    run_incremental(spark, log, state)
    return current_results(spark, state)
