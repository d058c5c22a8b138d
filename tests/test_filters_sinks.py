"""Filter operators and sinks on small rows built by the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from partylake.operators import filters as FL
from partylake.operators import joins
from partylake.plans import analytics, profiles
from partylake.session import new_work_dir
from partylake.sources import sinks


def _docs(spark):
    rows = [(1, [("Passport", "A1"), ("Passport", "A2")], [[("x", [1, 2])], [("y", [])]]),
            (2, [("Tax", "T1")], [[("z", [3])]]),
            (3, None, None)]
    schema = ("id long, docs array<struct<type:string,no:string>>, "
              "feats array<array<struct<name:string,vals:array<int>>>>")
    return spark.createDataFrame(rows, schema)


def test_filters(spark):
    df = _docs(spark)

    def ids(d):
        return sorted(r[0] for r in d.select("id").collect())

    assert ids(FL.filter_equals(df, "id", 2)) == [2]
    assert ids(FL.filter_present(df, "docs")) == [1, 2]
    assert ids(FL.filter_any_element(df, "docs", lambda d: d.getField("type") == "Passport")) == [1]
    assert ids(FL.filter_element_count(df, "docs", lambda d: d.getField("type") == "Passport", 1)) == [1]
    assert ids(FL.filter_element_count(df, "docs", lambda d: d.getField("type") == "Passport", 2)) == []


def test_flatten_and_filter(spark):
    rows = [(1, [(10, [("TEXT", "a"), ("DATE", "b")])]), (2, [(20, [])]), (3, None)]
    df = spark.createDataFrame(rows, "id long, f array<struct<fid:long,d:array<struct<t:string,v:string>>>>")
    out = FL.flatten_and_filter(df, ["id"], ["f", "d"], lambda leaf: leaf.getField("t") == "TEXT")
    assert [tuple(r) for r in out.collect()] == [(1, "TEXT", "a")]


def test_create_or_append_merges_schemas(spark):
    path = new_work_dir(spark, "append-test")
    sinks.create_or_append(spark.createDataFrame([(1,)], "a long"), path)
    sinks.create_or_append(spark.createDataFrame([(2, "x")], "a long, b string"), path)
    rows = sorted(tuple(r) for r in sinks.read_merged(spark, path).select("a", "b").collect())
    assert rows == [(1, None), (2, "x")]


def test_json_export_one_folder_per_key(spark):
    path = new_work_dir(spark, "json-test")
    df = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c")], "k long, v string")
    sinks.json_export(df, path, ["k"])
    back = spark.read.json(path)
    assert sorted(tuple(r) for r in back.select("k", "v").collect()) == [(1, "a"), (2, "b"), (2, "c")]


def test_sql_over_layers(spark):
    layers = {"layer_a": spark.createDataFrame([(1, "x"), (2, "y")], "id long, v string")}
    out = sinks.sql_over_layers(spark, layers, "SELECT v FROM layer_a WHERE id = 2")
    assert [r[0] for r in out.collect()] == ["y"]
    view = FL.restricted_view(layers["layer_a"], ["id"], "layer_a_ids")
    assert view.columns == ["id"]


def test_filter_nested_exists(spark):
    df = _docs(spark)
    out = FL.filter_nested_exists(df.select("id", F.flatten("feats").alias("feats")), "feats", "vals", lambda v: v > 2)
    assert sorted(r[0] for r in out.select("id").collect()) == [2]


def test_a_replaced_table_is_found_by_another_session(spark):
    root = new_work_dir(spark, "replace-test")
    first = sinks.replace_table(spark.createDataFrame([(1,), (2,)], "a long"), root)
    sinks.replace_table(spark.createDataFrame([(3, "x")], "a long, b string"), root)
    assert [tuple(r) for r in sinks.current_table(spark.newSession(), root).collect()] == [(3, "x")]
    assert first.count() == 2  # who reads the earlier version still can
    with pytest.raises(ValueError):
        sinks.current_table(spark, root + "-none")


def test_the_shared_customer_view_serves_other_sessions(spark, odd):
    view = analytics.restricted_customer_view(spark, odd, "customers_for_partners")
    assert not {"email", "phone", "contact_info"} & set(view.columns)
    assert spark.newSession().table("customers_for_partners").count() == view.count() > 0


def test_every_way_to_join_gives_the_same_rows(spark):
    # One key holds most rows of the large side; a null key matches nothing.
    fact = spark.createDataFrame([(7, i) for i in range(900)] + [(k, k) for k in range(20)] + [(None, 1)], "k long, x long")
    dim = spark.createDataFrame([(k, f"n{k}") for k in range(5, 30)], "k long, name string")
    for how in ("inner", "left"):
        want = sorted(map(tuple, fact.join(dim, "k", how).collect()), key=repr)
        hot = spark.createDataFrame([(7,)], "k long")
        for got in (joins.salted_join(fact, dim, "k", how, salts=4, hot=hot), joins.broadcast_join(fact, dim, "k", how),
                    joins.broadcast_join(fact, dim, "k", how, max_rows=3), joins.repartitioned_join(fact, dim, "k", 5, how)):
            assert sorted(map(tuple, got.collect()), key=repr) == want


def test_profile_export_is_shared_by_tasks_and_read_without_opening_it_first(spark, monkeypatch):
    # Made-up profiles; fields that are null everywhere stay away, as in the exported lines.
    gold = spark.range(40).coalesce(1).selectExpr(
        "id AS profile_id", "concat('P', id) AS app_profile_id", "'Individual' AS party_type", "CAST(NULL AS string) AS party_sub_type",
        "array(map('Last Name', 'Li', if(id = 7, 'Title', 'First Name'), 'Ana')) AS names", "array('x') AS addresses",
        "array(named_struct('List', 'A')) AS sanctions", "array(1) AS identifications", "array(2) AS `additional-features`", "array(3) AS relations")
    monkeypatch.setattr(profiles, "gold_profiles", lambda *_: gold)
    monkeypatch.setattr(profiles, "PROFILES_PER_TASK", 10)
    out = profiles.profile_json_export(spark, "", None)
    files = out.inputFiles()
    assert len(files) == 40 and len({f.rsplit("/part-", 1)[1][:5] for f in files}) > 1
    folder = files[0].rsplit("/profile_id=", 1)[0]
    assert out.schema == spark.read.json(folder).schema
    assert out.where("names[0].Title = 'Ana'").select("profile_id").collect() == [(7,)] and out.count() == 40
