"""Daily event statistics kept as mergeable bitmaps."""

from __future__ import annotations

from pyspark.sql import functions as F

from partylake.session import new_work_dir
from partylake.streaming import late_events as L


def test_batches_merge_into_the_dates_they_touch(spark):
    rows = [(1, 7, "login", "2025-11-01", "2025-11-01"), (2, 7, "view", "2025-11-01", "2025-11-01"), (3, None, "view", "2025-11-02", "2025-11-02"),
            (1, 7, "login", "2025-11-01", "2025-11-03"), (40_000, 99_999, None, "2025-11-01", "2025-11-03"), (-5, 0, "view", "2025-11-02", "2025-11-02")]
    events = spark.createDataFrame(rows, "event_id long, user_id long, event_type string, event_date string, arrival_date string")
    events = events.withColumn("event_date", F.col("event_date").cast("date"))
    table = new_work_dir(spark, "daily")
    for day in ("2025-11-01", "2025-11-02", "2025-11-03", "2025-11-03"):  # the last one is merged again
        batch = events.where(F.col("arrival_date") == day)
        touched = [r[0] for r in batch.select("event_date").distinct().collect()]
        files = {p for p in spark.read.parquet(table).inputFiles()} if day > "2025-11-01" else set()
        L.merge_batch(L.event_bits(batch), touched, table)
        left = files & set(spark.read.parquet(table).inputFiles())
        assert {f for f in files if not any(str(d) in f for d in touched)} == left
    got = {str(r.event_date): (r.dau, r.events, r.event_counts) for r in L.daily_stats(spark.read.parquet(table)).collect()}
    assert got == {"2025-11-01": (2, 3, {"login": 1, "view": 1}), "2025-11-02": (1, 2, {"view": 2})}
