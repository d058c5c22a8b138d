"""Operators on small rows built by the tests, odd rows included."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from partylake.functions.keys import set_fingerprint
from partylake.functions.names import display_name
from partylake.operators.decode import dedupe_entries_last_wins
from partylake.operators.joins import salted_join
from partylake.plans import analytics, customers
from partylake.streaming import cdc
from tests import brute as B
from tests.compare import duck


def test_salted_join_equals_plain_join(spark):
    # One hot key holding most rows, a null key, and keys without a match.
    fact = [(i, 1 if i % 3 else (i % 17), float(i)) for i in range(3000)] + [(9001, None, 1.0), (9002, 999, 2.0)]
    dim = [(1, "hot"), (2, "two"), (5, "five"), (None, "null"), (1000, "unused")]
    f = spark.createDataFrame(fact, "id long, k long, v double")
    d = spark.createDataFrame(dim, "k long, name string")
    for how in ("inner", "left"):
        salted = salted_join(f, d, "k", how, salts=8, share=0.05)
        plain = f.join(d, "k", how)
        assert sorted(salted.select("id", "k", "v", "name").collect()) == sorted(plain.select("id", "k", "v", "name").collect())


def test_fingerprint_ignores_order_and_repeats(spark):
    elems = [("a", "x"), ("a", "y"), ("b", "x")]
    shuffled = elems[::-1] + [("a", "x")]
    def fp(rows):
        df = spark.createDataFrame(rows, "k string, e string").select("k", F.md5("e").alias("h"))
        return {r["k"]: r["hash"] for r in set_fingerprint(df, "k").collect()}
    assert fp(elems) == fp(shuffled)
    assert fp(elems)["a"] != fp([("a", "x")])["a"]


def test_later_entry_wins_without_error(spark):
    df = spark.createDataFrame([([("k", "1"), ("j", "2"), ("k", "3")],)], "e array<struct<k:string,v:string>>")
    m = df.select(dedupe_entries_last_wins(F.col("e")).alias("m")).first()["m"]
    assert m == {"k": "3", "j": "2"}


def test_display_name_forms(spark):
    # Made-up names for the test.
    rows = [({"Last Name": "Doe", "First Name": "Jan", "Middle Name": "Q", "Script": "Latin"},),
            ({"Last Name": "Doe", "First Name": "Jan"},),
            ({"Entity Name": "Acme Trading", "ScriptStatus": "Unknown"},),
            ({},), (None,)]
    df = spark.createDataFrame(rows, "m map<string,string>")
    got = [r[0] for r in df.select(display_name(F.col("m"))).collect()]
    assert got == ["Doe, Jan (Q)", "Doe, Jan", "Acme Trading", None, None]


def test_cdc_any_batch_split_gives_same_table(spark, small):
    feed = spark.read.parquet(f"{small}/order_changes.parquet")
    whole = sorted(cdc.existing_orders(cdc.apply_batch(None, feed)).collect())
    rows = feed.collect()
    rng = random.Random(7)
    rng.shuffle(rows)
    cuts = sorted(rng.sample(range(1, len(rows)), 3))
    target = None
    for lo, hi in zip([0] + cuts, cuts + [len(rows)]):
        batch = spark.createDataFrame(rows[lo:hi], feed.schema)
        target = cdc.apply_batch(target, batch).checkpoint()
    assert sorted(cdc.existing_orders(target).collect()) == whole


def test_two_level_rollup_merges_exactly(spark, small):
    got = {(r["country"], r["currency"]): r for r in analytics.two_level_rollup(spark, small).collect()}
    exact = duck(small).execute("""
        WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM transactions)
        SELECT c.country, t.currency, CAST(SUM(CAST(t.amount AS DECIMAL(38,2))) AS DECIMAL(38,2)) AS total,
               COUNT(t.amount) AS n, COUNT(DISTINCT t.customer_id) AS customers
        FROM t JOIN customer_profiles c ON t.customer_id = c.customer_id GROUP BY 1, 2""").fetchall()
    assert len(got) == len(exact)
    for country, currency, total, n, customers_n in exact:
        r = got[(country, currency)]
        assert r["total_amount"] == total
        if n:
            assert abs(r["avg_amount"] - float(total) / n) < 1e-9
        assert abs(r["approx_customers"] - customers_n) <= max(0.05 * customers_n, 2)


def test_record_fanout_matches_rows(spark, odd):
    expected = {}
    for r in B.rows(odd, "customer_profiles"):
        addrs = r["past_addresses"] or []
        if any(a is None or any(a[k] is None for k in ("street", "city", "state", "zip")) for a in addrs) \
                or r["first_name"] is None or r["last_name"] is None:
            expected[r["customer_id"]] = {}
            continue
        rec = (f"{r['first_name']} {r['last_name']}",
               [f"{a['street']}, {a['city']}, {a['state']} {a['zip']}" for a in addrs])
        expected[r["customer_id"]] = {f"record_{i}": rec for i in (1, 2, 3)}
    got = {r["customer_id"]: {k: (v["full_name"], list(v["addresses"])) for k, v in r["records"].items()}
           for r in customers.record_fanout(spark, odd).collect()}
    assert got == expected


def test_ordered_row_number_spreads_a_hot_key(spark):
    from pyspark.sql import Window

    from partylake.operators.windows import ordered_row_number

    # One key holds most rows; a null key and single-row keys are mixed in.
    rows = [(1, i, f"r{i % 7}") for i in range(500)] + [(None, 1, "a"), (None, 2, None)] + \
        [(k, 0, "x") for k in range(2, 40)]
    df = spark.createDataFrame(rows, "k long, a long, b string")
    order = [F.col("a").asc(), F.col("b").asc_nulls_first()]
    got = ordered_row_number(df, "k", order, "n", partitions=7)
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("k").orderBy(*order)))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_hub_report_leads_with_the_most_linked_profile(spark, small):
    from partylake.plans import explore

    hubs = explore.relationship_hub_report(spark, small, n=3).collect()
    counts = explore.multi_relationship_profiles(spark, small, n=0).collect()
    assert hubs[0]["incoming"] == max(r["incoming"] for r in counts)
    assert all(0 < h["share_of_links"] <= 1 for h in hubs)


def test_clustered_files_cover_narrow_date_ranges(spark, small):
    import pyarrow.parquet as pq

    from partylake.plans.analytics import write_clustered
    from partylake.session import new_work_dir

    tx = spark.read.parquet(f"{small}/transactions.parquet")
    path = new_work_dir(spark, "clustered-test")
    write_clustered(tx, ["txn_date", "customer_id"], path, partitions=4)
    files = sorted(f for f in spark.read.parquet(path).inputFiles())
    ranges = []
    for f in files:
        col = pq.read_table(f.replace("file:", ""), columns=["txn_date"]).column("txn_date").to_pylist()
        ranges.append((min(col), max(col)))
    ranges.sort()
    # Files are range-ordered: each file's dates start at or after the previous file's last date.
    assert all(b[0] >= a[1] for a, b in zip(ranges, ranges[1:]))
    assert spark.read.parquet(path).count() == tx.count()


def test_clustered_files_hold_a_bounded_number_of_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(analytics, "ROWS_PER_FILE", 1000)
    # One busy customer on one day: rows that compress to almost nothing.
    tx = spark.range(8000).selectExpr("id AS transaction_id", "7L AS customer_id", "1.5D AS amount", "'EUR' AS currency",
                                      "DATE'2025-01-01' AS txn_date", "TIMESTAMP'2025-01-01 10:00:00' AS posted_at")
    tx.write.parquet(f"{tmp_path}/transactions.parquet")
    out = analytics.clustered_write(spark, str(tmp_path))
    rows = [r["count"] for r in out.groupBy(F.input_file_name()).count().collect()]
    assert sum(rows) == 8000 and max(rows) < 2000


def test_tasks_over_transactions_hold_a_bounded_number_of_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(analytics, "ROWS_PER_TASK", 500)
    spark.range(20000).selectExpr("id % 10000 AS transaction_id", "'EUR' AS currency").write.parquet(f"{tmp_path}/transactions.parquet")
    tx = analytics._transactions(spark, str(tmp_path), "transaction_id", "currency")
    rows = [r["count"] for r in tx.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(rows) == 10000 and max(rows) < 500
