"""Publishing of history runs: stops, sessions, rival publishers, restores and changed code labels."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from partylake.plans import history as H
from partylake.plans import versions
from partylake.session import new_work_dir
from partylake.sources.sinks import create_once


@pytest.fixture()
def feed(small, tmp_path):
    """The small feed in a folder of its own, so that its history is built from the start."""
    for table in H.FEED_TABLES:
        (tmp_path / f"{table}.parquet").symlink_to(f"{small}/{table}.parquet")
    return str(tmp_path)


def rows(df):
    return sorted(str(r) for r in df.collect())


def test_a_later_session_publishes_the_rest(spark, feed, small, monkeypatch):
    publish, done = H.publish, []

    def stopping(spark, store, run, *args):
        if len(done) == 2:
            raise KeyboardInterrupt
        done.append(run)
        return publish(spark, store, run, *args)

    monkeypatch.setattr(H, "publish", stopping)
    with pytest.raises(KeyboardInterrupt):
        versions.publish_load(spark, feed)
    monkeypatch.setattr(H, "publish", publish)
    monkeypatch.setattr(H, "_SEEN", {})  # as in a new session
    monkeypatch.setattr(H, "stage_pending", None)  # what was staged is not staged again
    log = versions.publish_load(spark, feed).collect()
    assert [r.run_id for r in log[:2]] == done and [r.seq for r in log] == list(range(1, len(log) + 1))
    assert len({r.run_id for r in log}) == len(log) == len(H.load_stamps(spark, feed)) > 2
    monkeypatch.undo()
    assert rows(versions.silver_alias_history(spark, feed)) == rows(versions.silver_alias_history(spark, small))


def test_one_of_many_publishers_succeeds(spark):
    store = H.HistoryStore(new_work_dir(spark, "rivals"))
    for base, run in ((None, "r1"), ("r1", "r2")):
        with ThreadPoolExecutor(8) as pool:
            won = list(pool.map(lambda i: H.publish(spark, store, run, base, f"a{i}"), range(8)))
        assert sum(won) == 1
    assert [r.run_id for r in H.publish_log(spark, store).orderBy("seq").collect()] == ["r1", "r2"]
    assert create_once(spark, f"{store.root}/one", "x") and not create_once(spark, f"{store.root}/one", "y")
    assert open(f"{store.root}/one").read() == "x"


def test_a_restore_takes_runs_back_until_they_are_published_again(spark, feed, monkeypatch):
    before = {r.run_id: r for r in versions.list_loads(spark, feed).collect()}
    stamps = H.load_stamps(spark, feed)
    second = stamps[1]["pulled_at"]
    history, then = rows(versions.silver_alias_history(spark, feed)), rows(versions.as_of_restore(spark, feed, second))
    assert rows(versions.as_of_restore(spark, feed, second, publish=True)) == then == rows(versions.silver_alias_history(spark, feed))
    after = {r.run_id: r for r in versions.list_loads(spark, feed).collect()}
    assert [(r.run_id, r.rows, r.active_rows) for r in after.values()] == [(r.run_id, r.rows, r.active_rows) for r in before.values()]
    assert [r.published for _, r in sorted(after.items())] == [True, True] + [False] * (len(stamps) - 2)
    assert [r.run_id for r in versions.publish_load(spark, feed).collect()] == [s["run_id"] for s in stamps[:2]]
    assert {r[0] for r in versions.snapshot_diff(spark, feed).select("extraction_timestamp").distinct().collect()} <= {s["stamp"] for s in stamps[:2]}
    assert rows(versions.as_of_restore(spark, feed, stamps[-1]["pulled_at"], publish=True)) == history
    assert rows(versions.list_loads(spark, feed)) == sorted(str(r) for r in before.values())


def test_a_new_label_changes_the_section(spark, small, tmp_path):
    """The last pull repeats the one before, but for the label of one document type."""
    tables = {t: pq.read_table(f"{small}/{t}.parquet") for t in H.FEED_TABLES}
    pulls = sorted(set(tables["party_pulls"]["pulled_at"].to_pylist()))[:2]
    for name, table in tables.items():
        first = [r for r in table.to_pylist() if r["pulled_at"] == pulls[0]]
        again = [r | {"pulled_at": pulls[1]} for r in first]
        if name == "reference_value_sets":
            kinds = [dict(k) for k in again[0]["IDRegDocTypeValues"]["IDRegDocType"]]
            for kind in kinds:
                kind["_VALUE"] = f"{kind['_VALUE']} (new name)"
            again[0]["IDRegDocTypeValues"] = {"IDRegDocType": kinds}
        pq.write_table(pa.Table.from_pylist(first + again, table.schema), tmp_path / f"{name}.parquet")
    changes = versions.change_log(spark, str(tmp_path)).where(f"extraction_timestamp > '{pulls[0]:%Y-%m-%dT%H:%M:59}'")
    documented = {d["_IdentityID"] for d in tables["id_reg_documents"].to_pylist() if d["pulled_at"] == pulls[0]}
    found = changes.where("action = 'update'").collect()
    assert found and {r.update_type for r in found} == {"DOCUMENTS"} and {r.identity_id for r in found} <= documented
