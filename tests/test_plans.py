"""Plan checks and invariance properties of the pipeline jobs."""

from __future__ import annotations

from pyspark.sql import functions as F

from partylake.plans import explore, silver
from partylake.plans.analytics import with_daily_totals
from partylake.sources.tables import latest_pull, read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_pipeline_plans_run_without_python(spark, small):
    pull = latest_pull(read_table(spark, small, "party_pulls"))
    for df in (silver.pull_aliases(spark, small, pull), explore.multi_passport_parties(spark, small),
               silver.pull_snapshots(spark, small, pull=pull)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_pull_filter_and_pruning_reach_the_scan(spark, small):
    df = explore.profiles_by_party_type(spark, small)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(pulled_at), EqualTo(pulled_at" in text
    assert "Identity" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_alias_keys_do_not_depend_on_layout(spark, small):
    pull = latest_pull(read_table(spark, small, "party_pulls"))
    keys = sorted(tuple(r) for r in silver.pull_aliases(spark, small, pull).select("alias_id", "alias_hash").collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = sorted(tuple(r) for r in silver.pull_aliases(spark, small, pull).select("alias_id", "alias_hash").collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert keys == again


def test_section_fingerprints_do_not_depend_on_layout(spark, small):
    pull = latest_pull(read_table(spark, small, "party_pulls"))
    first = sorted(tuple(r) for r in silver.pull_snapshots(spark, small, pull=pull)
                   .select("alias_hash", *silver.SECTION_HASHES).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        second = sorted(tuple(r) for r in silver.pull_snapshots(spark, small, pull=pull)
                        .select("alias_hash", *silver.SECTION_HASHES).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert first == second


def test_stage_counts_shuffle_numbers_only(spark, small):
    plan = _plan(explore.feed_stage_counts(spark, small))
    scan = next(part for part in plan.split("ReadSchema:")[1:] if "Identity" in part.split("\n")[0]).split("\n")[0]
    assert "Feature" not in scan and "SanctionsEntryReference" not in scan


def test_a_busy_store_day_is_spread_over_tasks(spark):
    rows = spark.range(4000).selectExpr("id line_id", "IF(id % 2 = 0, 1L, id) store_id", "DATE'2026-01-01' sale_date", "0.1D revenue")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = with_daily_totals(rows).withColumn("task", F.spark_partition_id())
        busy = found.where("store_id = 1 AND line_id != 1").agg(F.countDistinct("task"), F.count("*"), F.max("daily_total")).first()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert busy[0] >= 4 and busy[1] == 2000 and str(busy[2]) == "200.10"
