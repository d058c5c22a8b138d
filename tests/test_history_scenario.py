"""A four-pull alias history built from small tables the test writes.

Pull 1 lists party A (a primary alias and a second alias) and party B.
Pull 2 drops A's second alias and adds a document to A's identity.
Pull 3 renames A's primary alias; pull 4 renames it back.
The names are changed copies of generated sample rows.
"""

from __future__ import annotations

import copy
import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from partylake.plans import history as H
from partylake.session import new_work_dir

TABLES = ["party_pulls", "id_reg_documents", "feed_locations", "sanctions_entries", "profile_relationships",
          "reference_value_sets"]


def _party_with_two_aliases(rows):
    for r in rows:
        for p in r["Profile"] or []:
            ident = (p["Identity"] or [None])[0]
            if not ident or not ident["Alias"] or len(ident["Alias"]) < 2 or not p["_ID"]:
                continue
            primaries = [a for a in ident["Alias"] if a["_Primary"]]
            others = [a for a in ident["Alias"] if a["_Primary"] is False]
            parts = (primaries and primaries[0]["DocumentedName"]
                     and primaries[0]["DocumentedName"][0]["DocumentedNamePart"])
            if primaries and others and parts and len(r["Profile"]) == 1 and len(p["Identity"]) == 1:
                return r
    raise AssertionError("no suitable party in the sample")


@pytest.fixture(scope="module")
def scenario(tmp_path_factory, small):
    src = {t: pq.read_table(f"{small}/{t}.parquet") for t in TABLES}
    first = min(src["party_pulls"].column("pulled_at").to_pylist())
    parties = [r for r in src["party_pulls"].to_pylist() if r["pulled_at"] == first]
    a = copy.deepcopy(_party_with_two_aliases(parties))
    b = copy.deepcopy(next(r for r in parties if r["_FixedRef"] != a["_FixedRef"] and r["Profile"]))
    ident = a["Profile"][0]["Identity"][0]
    primary = next(x for x in ident["Alias"] if x["_Primary"])
    second = next(x for x in ident["Alias"] if x["_Primary"] is False)
    ident["Alias"] = [primary, second]
    doc = copy.deepcopy(src["id_reg_documents"].to_pylist()[0])
    doc["_IdentityID"] = ident["_ID"]
    times = [dt.datetime(2026, 3, d, 8, 0, tzinfo=dt.timezone.utc) for d in (2, 9, 16, 23)]

    def party_rows(t, step):
        pa_ = copy.deepcopy(a)
        al = pa_["Profile"][0]["Identity"][0]["Alias"]
        if step >= 2:
            del al[1]
        if step == 3:
            part = al[0]["DocumentedName"][0]["DocumentedNamePart"][0]["NamePartValue"]
            part["_VALUE"] = (part["_VALUE"] or "") + " RENAMED"
        rows = [pa_, copy.deepcopy(b)]
        for r in rows:
            r["pulled_at"], r["input_file"] = t, f"pull_{step}.xml"
        return rows

    base = tmp_path_factory.mktemp("feed")
    data = {t: [] for t in TABLES}
    ref = src["reference_value_sets"].to_pylist()[0]
    for step, t in enumerate(times, start=1):
        data["party_pulls"] += party_rows(t, step)
        if step >= 2:
            d = copy.deepcopy(doc)
            d["pulled_at"], d["input_file"] = t, f"pull_{step}.xml"
            data["id_reg_documents"].append(d)
        r = copy.deepcopy(ref)
        r["pulled_at"], r["input_file"] = t, f"pull_{step}.xml"
        data["reference_value_sets"].append(r)
    for t in TABLES:
        pq.write_table(pa.Table.from_pylist(data[t], schema=src[t].schema), str(base / f"{t}.parquet"))
    return str(base), times


def test_actions_and_versions(spark, scenario):
    base, times = scenario
    store = H.HistoryStore(new_work_dir(spark, "history-scenario"))
    report = H.run_loads(spark, base, store)
    assert [r["published"] for r in report] == [True] * 4
    changes = spark.read.parquet(store.changes)
    got = sorted((r["run_id"], r["action"], r["update_type"] or "", r["version"])
                 for r in changes.select("run_id", "action", "update_type", "version").collect())
    runs = [r["run_id"] for r in report]
    expected = sorted([
        (runs[0], "insert", "", 1), (runs[0], "insert", "", 1), (runs[0], "insert", "", 1),
        (runs[1], "delete", "", 1), (runs[1], "delete", "", 1), (runs[1], "update", "DOCUMENTS", 2),
        (runs[2], "delete", "", 2), (runs[2], "insert", "", 1),
        (runs[3], "delete", "", 1), (runs[3], "insert", "", 1),
    ])
    assert got == expected
    history = H.published_history(spark, store)
    assert history.count() == 6  # six rows were created; closing a row changes it in place
    active = history.where("active_flag = 'Y'")
    assert active.count() == 2
    # The name that came back starts again at version 1, with its first alias_id.
    back = active.where(F.col("is_primary") & (F.col("updated_at") == "2026-03-23 08:00:00")).collect()
    assert len(back) == 1 and back[0]["version"] == 1
    firsts = history.where(F.col("alias_id") == back[0]["alias_id"]).select("version", "end_date").collect()
    assert sorted((r["version"], r["end_date"] or "") for r in firsts) == [
        (1, ""), (1, "2026-03-09 08:00:00"), (2, "2026-03-16 08:00:00")]
