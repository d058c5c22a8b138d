"""Alias history: the one-pass staging equals pull-by-pull application, laws hold, restarts resume."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from partylake.operators import decode as D
from partylake.plans import history as H
from partylake.plans import silver
from partylake.session import new_work_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def built(request, spark, root):
    base = f"{root}/{request.param}"
    store = H.HistoryStore(new_work_dir(spark, "history-test"))
    report = H.run_loads(spark, base, store)
    return base, store, report


def _names_text(c):
    """Documented names as JSON with each map's entries sorted, so map order does not matter."""
    return F.to_json(F.transform(c, lambda m: F.map_from_entries(F.array_sort(F.map_entries(m)))))


def _rows(df):
    cols = [c for c in H.STORED_COLUMNS if c != "documented_names"]
    return sorted(tuple(r) for r in df.select(*cols, _names_text(F.col("documented_names"))).collect())


def test_every_pull_published_in_order(spark, built):
    base, store, report = built
    assert all(r["published"] for r in report)
    log = H.publish_log(spark, store).orderBy("seq").collect()
    assert [r["run_id"] for r in log] == [r["run_id"] for r in report]
    assert log[0]["base_run_id"] is None
    assert all(b["base_run_id"] == a["run_id"] for a, b in zip(log, log[1:]))


def test_one_pass_equals_pull_by_pull(spark, built):
    base, store, _ = built
    stamps = H.load_stamps(spark, base)
    active = H._empty_history(spark).select(*H.STORED_COLUMNS)
    closed = None
    for st in stamps:
        snap = spark.read.parquet(store.snapshots).where(F.col("run_id") == st["run_id"])
        changes = H.snapshot_changes(snap, active, st["pull_time"], st["stamp"]).checkpoint()
        gone = changes.where(F.col("action") == "delete").select(*H.STORED_COLUMNS)
        closed = gone if closed is None else closed.unionByName(gone)
        keep = active.join(gone.select("alias_hash"), "alias_hash", "left_anti").select(*H.STORED_COLUMNS)
        active = keep.unionByName(changes.where(F.col("action") != "delete").select(*H.STORED_COLUMNS))
        active = active.checkpoint()
    expected = active.unionByName(closed)
    assert _rows(H.published_history(spark, store)) == _rows(expected)


def test_first_pull_only_inserts(spark, built):
    _, store, report = built
    first = spark.read.parquet(store.changes).where(F.col("run_id") == report[0]["run_id"])
    assert {r[0] for r in first.select("action").distinct().collect()} == {"insert"}


def test_one_active_row_per_alias_and_no_overlap(spark, built):
    _, store, _ = built
    h = H.published_history(spark, store)
    assert h.where("active_flag = 'Y'").groupBy("alias_hash").count().where("count > 1").count() == 0
    a, b = h.alias("a"), h.alias("b")
    overlap = a.join(b, (F.col("a.alias_hash") == F.col("b.alias_hash")) & (F.col("a.updated_at") < F.col("b.updated_at"))
                     & (F.coalesce(F.col("a.end_date"), F.lit("9999")) > F.col("b.updated_at")))
    assert overlap.count() == 0


def test_active_rows_are_latest_pull_aliases(spark, built):
    base, store, _ = built
    active = H.published_history(spark, store).where("active_flag = 'Y'")
    latest = silver.silver_alias_refresh(spark, base)
    cols = [c for c in D.ALIAS_COLUMNS if c != "documented_names"]

    def key(df):
        return sorted(tuple(r) for r in df.select(*cols, _names_text(F.col("documented_names"))).distinct().collect())

    assert key(active) == key(latest)


def test_restart_resumes_without_reapplying(spark, root):
    base = f"{root}/sf0.001"
    one_shot = H.HistoryStore(new_work_dir(spark, "history-one-shot"))
    H.run_loads(spark, base, one_shot)
    store = H.HistoryStore(new_work_dir(spark, "history-resume"))
    calls = {"n": 0}

    def failing_third(pull):
        calls["n"] += 1
        return {"feed_problem": 1 if calls["n"] == 3 else 0}

    first = H.run_loads(spark, base, store, audit_limits={"feed_problem": 0}, feed_audit=failing_third)
    assert [r["published"] for r in first] == [True, True, False]
    second = H.run_loads(spark, base, store)
    assert second and all(r["published"] for r in second)
    assert H.run_loads(spark, base, store) == []
    assert _rows(H.published_history(spark, store)) == _rows(H.published_history(spark, one_shot))


def test_feed_audit_limits_block_publishing(spark, root):
    from partylake.plans.audit import feed_audit_gate

    base = f"{root}/odd"
    store = H.HistoryStore(new_work_dir(spark, "history-gated"))
    report = H.run_loads(spark, base, store, audit_limits={"party_pulls.repeated_row": 0},
                         feed_audit=feed_audit_gate(spark, base))
    blocked = [r for r in report if not r["published"]]
    assert blocked, "the odd copy repeats party rows, so some pull must be held back"
    assert blocked[0]["violations"]["party_pulls.repeated_row"] > 0
    assert all(r["published"] for r in report[:-1]) and not report[-1]["published"]


def test_change_timeline_adds_up_to_the_change_counts(spark, root):
    from partylake.plans import versions

    base = f"{root}/sf0.001"
    per_profile = versions.profile_change_timeline(spark, base).agg(
        F.sum("inserts"), F.sum("updates"), F.sum("deletes")).first()
    by_action = {r["action"]: r["n"] for r in versions.snapshot_diff(spark, base)
                 .groupBy("action").agg(F.sum("changes").alias("n")).collect()}
    assert tuple(per_profile) == (by_action.get("insert", 0), by_action.get("update", 0), by_action.get("delete", 0))


def test_unpublished_runs_are_listed_and_can_be_discarded(spark, root):
    base = f"{root}/sf0.001"
    store = H.HistoryStore(new_work_dir(spark, "history-discard"))
    calls = {"n": 0}

    def failing_third(pull):
        calls["n"] += 1
        return {"feed_problem": 1 if calls["n"] == 3 else 0}

    H.run_loads(spark, base, store, audit_limits={"feed_problem": 0}, feed_audit=failing_third)
    runs = {r["run_id"]: r["published"] for r in H.list_runs(spark, store).collect()}
    staged = sorted(r for r, published in runs.items() if not published)
    published = sorted(r for r, p in runs.items() if p)
    assert staged and published
    H.discard_run(spark, store, staged[-1])
    after = {r["run_id"] for r in H.list_runs(spark, store).collect()}
    assert staged[-1] not in after and set(published) <= after
    with pytest.raises(ValueError):
        H.discard_run(spark, store, published[0])
    # Readers still see exactly the last published run.
    assert H.current_run(spark, store)[0] == published[-1]
