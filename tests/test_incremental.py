"""Incremental results: any split of the loads, stops between loads, and earlier IDs that stay where they are."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from partylake.session import new_work_dir
from partylake.streaming import incremental as I

UTC = dt.timezone.utc
COLUMNS = "transaction_id long, customer_id long, amount double, txn_date date, posted_at timestamp"


def rows(spark, state):
    return sorted(tuple(r) for r in I.current_results(spark, state).select(
        "customer_id", "transactions", "total_amount", "last_txn_date").collect())


def test_any_split_and_rerun(spark, odd):
    log = spark.read.parquet(f"{odd}/transactions.parquet")
    full = I.MergeState(new_work_dir(spark, "merge-full"))
    loads = I.run_incremental(spark, log, full)
    assert loads == [r[0] for r in log.where("posted_at IS NOT NULL").select(F.to_date("posted_at").alias("d")).distinct().orderBy("d").collect()]
    split = I.MergeState(new_work_dir(spark, "merge-split"))
    recorded = [d for month in (2, 6, 11) for d in I.run_incremental(spark, log, split, until=dt.date(2025, month, 1))]
    recorded += I.run_incremental(spark, log, split)
    assert recorded == loads
    assert I.run_incremental(spark, log, split) == []
    assert rows(spark, split) == rows(spark, full)


@pytest.fixture
def log(spark):
    """Four loads; transaction 1 comes again in the third, transaction 5 in the fourth."""
    day = lambda d: dt.datetime(2026, 1, d, 12, tzinfo=UTC)
    on = dt.date(2026, 1, 1)
    return spark.createDataFrame([
        (1, 7, 1.10, on, day(1)), (2, 7, None, on, day(1)), (3, 8, None, on, day(2)), (4, None, 9.0, on, day(2)),
        (1, 7, 1.10, on, day(3)), (5, 7, 2.05, on, day(3)), (5, 7, 2.05, on, day(4)), (6, 9, 0.01, on, day(4))], COLUMNS)


def test_a_stop_between_loads_keeps_those_recorded(spark, log, monkeypatch):
    state = I.MergeState(new_work_dir(spark, "merge-stop"), buckets=4)
    create, made = I.create_once, []

    def stop_after_two(*args):
        if len(made) == 2:
            raise KeyboardInterrupt
        made.append(args)
        return create(*args)

    monkeypatch.setattr(I, "create_once", stop_after_two)
    with pytest.raises(KeyboardInterrupt):
        I.run_incremental(spark, log, state)
    monkeypatch.undo()
    on = dt.date(2026, 1, 1)
    as_text = lambda found: [(c, n, None if total is None else str(total), last) for c, n, total, last in found]
    assert as_text(rows(spark, state)) == [(7, 2, "1.10", on), (8, 1, None, on)]
    assert I.run_incremental(spark, log, state) == [dt.date(2026, 1, 3), dt.date(2026, 1, 4)]
    assert as_text(rows(spark, state)) == [(7, 3, "3.15", on), (8, 1, None, on), (9, 1, "0.01", on)]


def test_of_two_runs_one_records_a_load(spark, log, monkeypatch):
    state = I.MergeState(new_work_dir(spark, "merge-rivals"), buckets=4)
    create = I.create_once

    def after_a_rival(*args):
        monkeypatch.undo()
        assert len(I.run_incremental(spark, log, state)) == 4
        return create(*args)

    monkeypatch.setattr(I, "create_once", after_a_rival)
    assert I.run_incremental(spark, log, state) == []
    assert [r[:2] for r in rows(spark, state)] == [(7, 3), (8, 1), (9, 1)]


def test_counted_ids_are_not_shuffled(spark, log):
    state = I.MergeState(new_work_dir(spark, "merge-plan"), buckets=4)
    (first,) = I.run_incremental(spark, log, state, until=dt.date(2026, 1, 1))
    pending = log.withColumn("load_date", F.to_date("posted_at")).where(F.col("load_date") > F.lit(first))
    plan = I.new_transactions(spark, pending, state, first)._jdf.queryExecution().executedPlan().toString()
    counted = plan[plan.index("FileScan parquet"):]
    assert "Bucketed: true" in counted
    assert plan.count("Exchange") == 1  # that of the new rows
