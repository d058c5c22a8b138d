"""Networks, hourly order changes, renamed aliases and name screening against brute force."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from partylake.plans import screening
from partylake.plans.networks import networks, party_networks
from partylake.plans.renames import alias_name_changes, renamed_aliases
from partylake.plans.screening import customer_name_screening, screen
from partylake.plans.silver import silver_alias_refresh
from partylake.session import new_work_dir
from partylake.streaming import cdc, hourly


def brute_networks(links):
    home = {p: p for link in links for p in link}
    for _ in home:
        for a, b in links:
            home[a] = home[b] = min(home[a], home[b])
    sizes = {n: list(home.values()).count(n) for n in home.values()}
    return {(p, n, sizes[n]) for p, n in home.items()}


def test_networks_of_chains_loops_and_hubs(spark):
    links = [(5, 4), (4, 9), (9, 5), (7, 7), (20, 1), (1, 20)] + [(100, n) for n in range(101, 140)] + [(139, 3)]
    df = spark.createDataFrame(links + [(None, 5), (8, None)], "from_id long, to_id long")
    got = networks(df).collect()
    assert {tuple(r) for r in got} == brute_networks(links) and len(got) == len({r.profile_id for r in got})
    assert networks(df.where("false")).count() == 0


def test_networks_of_a_pull(spark, small):
    rows = spark.read.parquet(f"{small}/profile_relationships.parquet")
    last = rows.agg(F.max("pulled_at")).first()[0]
    links = [tuple(r) for r in rows.where(F.col("pulled_at") == F.lit(last)).select("_FromProfileID", "_ToProfileID").collect()]
    assert {tuple(r) for r in party_networks(spark, small).collect()} == brute_networks(links)


def brute_hours(changes):
    orders, out = {}, {}
    hour_of = lambda c: c["changed_at"].replace(minute=0, second=0, microsecond=0)
    for hour in sorted({hour_of(c) for c in changes}):
        before = dict(orders)
        for c in sorted((c for c in changes if hour_of(c) == hour), key=lambda c: (c["changed_at"], c["change_id"])):
            orders.pop(c["order_id"], None)
            if c["change_op"] != "DELETE":
                orders[c["order_id"]] = (c["customer_id"], c["order_date"], c["amount"], c["status"])
        total = lambda t: sum(round((v[2] or 0) * 100) for v in t.values())
        counts = (len(orders.keys() - before.keys()), sum(before[k] != orders[k] for k in orders.keys() & before.keys()),
                  len(before.keys() - orders.keys()))
        if any(counts):
            out[hour] = (*counts, total(orders) - total(before))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_hourly_changes_follow_the_orders_table(spark, root, folder):
    base = f"{root}/{folder}"
    feed = spark.read.parquet(f"{base}/order_changes.parquet")
    rows = [r.asDict() for r in feed.where("changed_at IS NOT NULL").collect()]
    got = hourly.hourly_order_changes(spark, base, runs=4).collect()
    assert {r.hour: (r.created, r.modified, r.removed, int(r.amount_change * 100)) for r in got} == brute_hours(rows)
    left = cdc.cdc_apply(spark, base)
    assert sum(r.created - r.removed for r in got) == left.count()


def test_hourly_report_resumes_after_a_stop(spark, small):
    feed = spark.read.parquet(f"{small}/order_changes.parquet")
    state = new_work_dir(spark, "hours")
    middle = feed.agg(F.expr("percentile_approx(unix_seconds(changed_at), 0.5)")).first()[0] // 3600 * 3600
    assert hourly.run_hours(spark, feed, state, until=dt.datetime.fromtimestamp(middle, dt.timezone.utc))
    assert hourly.run_hours(spark, feed, state) and not hourly.run_hours(spark, feed, state)
    once = hourly.hourly_order_changes(spark, small, runs=1)
    assert sorted(hourly.report(spark, state).collect()) == sorted(once.collect())


def test_renamed_aliases_pair_ended_with_new_names(spark):
    rows = [(1, None, "Name", True, [{"Last": "A", "First": "B"}], 0), (1, None, "Name", True, [{"First": "B", "Last": "A"}], 1),
            (1, None, "Name", True, [{"Last": "a"}], 2), (2, 5, "Name", True, [{"Last": "X"}], 0), (2, 5, "Name", True, [{"Last": "Y"}], 2),
            (3, 6, "A.K.A.", False, [{"Last": "P"}], 1), (3, 6, "A.K.A.", False, [{"Last": "Q"}], 1), (3, 6, "A.K.A.", False, [{"Last": "R"}], 2)]
    df = spark.createDataFrame(rows, "profile_id long, identity_id long, alias_type_value string, is_primary boolean, "
                                     "documented_names array<map<string,string>>, pull int")
    got = {(r["at"], r.profile_id, str(r.old_names[0].get("Last")), str(r.new_names[0].get("Last"))) for r in renamed_aliases(df, 3).collect()}
    assert got == {(2, 1, "A", "a"), (2, 3, "P", "R"), (2, 3, "Q", "R")}


def test_alias_name_changes_of_consecutive_pulls(spark, small):
    pulls = [r[0] for r in spark.read.parquet(f"{small}/party_pulls.parquet").select("pulled_at").distinct().orderBy("pulled_at").collect()]
    fixed = lambda names: tuple(tuple(sorted(n.items(), key=str)) for n in names)
    tables = [{(r.profile_id, r.identity_id, r.alias_type_value, r.is_primary, fixed(r.documented_names))
               for r in silver_alias_refresh(spark, small, p).collect()} for p in pulls]
    want = sorted((p.strftime("%Y-%m-%dT%H:%M:00"), *new[:4], old[4], new[4]) for p, before, now in zip(pulls[1:], tables, tables[1:])
                  for old in before - now for new in now - before if old[:4] == new[:4])
    got = sorted((*r[:5], fixed(r.old_names), fixed(r.new_names)) for r in alias_name_changes(spark, small).collect())
    assert got == want and got


def brute_grams(name):
    words = re.split(r"[\W_]+", (name or "").lower())
    return {f" {w} "[i:i + 3] for w in words for i in range(len(w))}


def brute_screening(customers, listed, threshold):
    sets = {(profile, frozenset(brute_grams(name))) for profile, name in listed if brute_grams(name)}
    best = {}
    for customer, name in customers:
        grams = brute_grams(name)
        for profile, other in sets:
            share = len(grams & other) / len(grams | other)
            if grams and share >= threshold:
                best[customer, profile] = max(share, best.get((customer, profile), 0))
    return best


@pytest.mark.parametrize("threshold", [0.3, 0.4, 0.75, 1.0])
def test_screening_finds_all_similar_names(spark, threshold):
    rng = random.Random(3)
    parts = ["Ana", "Anna", "Li", "O'Neil", "Müller", "MULLER", "van", "Петров", "Petrov", "X", "Hanna-Lee", "77", "Johannson", "Johansson"]
    names = [" ".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(120)] + [None, "", " -- "]
    customers, listed = list(enumerate(names)), [(n % 25, name) for n, name in enumerate(reversed(names))]
    found = screen(spark.createDataFrame(customers, "customer_id long, name string"),
                   spark.createDataFrame(listed, "profile_id long, listed_name string"), threshold).collect()
    want = brute_screening(customers, listed, threshold)
    assert {(r.customer_id, r.profile_id): r.similarity for r in found} == want and len(found) == len(want)
    shown = dict(customers)
    for r in found:
        a, b = brute_grams(shown[r.customer_id]), brute_grams(r.listed_name)
        assert len(a & b) / len(a | b) == r.similarity


def test_screening_in_many_tasks_finds_the_same(spark, monkeypatch):
    for name, size in {"BLOCK": 9, "STRIP": 4, "SHARE": 8, "MATCHES": 3}.items():
        monkeypatch.setattr(screening, name, size)
    rng, far = random.Random(5), 2**60 + 1  # made-up names; IDs that floating-point numbers can't hold
    names = [" ".join(rng.choices(["ana", "anna", "hanna", "petrov", "petrova", "li"], k=2)) for _ in range(40)]
    names += [" ".join(f"{n:03}" for n in range(k, 130 + k)) for k in (0, 9)]  # more than 255 trigrams
    customers, listed = list(enumerate(names)), [(far + n, name) for n, name in enumerate(names)]
    found = screen(spark.createDataFrame(customers, "customer_id long, name string"),
                   spark.createDataFrame(listed, "profile_id long, listed_name string")).collect()
    assert {(r.customer_id, r.profile_id): r.similarity for r in found} == brute_screening(customers, listed, 0.4)


def test_screening_keeps_no_pairs_of_dissimilar_names(spark):
    # Made-up names: all share the trigrams of "maria", and no two are similar.
    names = spark.range(300).selectExpr("id", "concat('maria ', substring(sha2(cast(id as string), 256), 1, 30)) AS name")
    grams = screening._with_grams(names.withColumnRenamed("id", "profile_id").withColumnRenamed("name", "listed_name"), "listed_name")
    similar = screening.similar_names(grams.selectExpr("unhex(md5(grams)) AS set_id", "grams"), grams, 0.4)
    assert similar.count() == 300  # each with itself
    assert "Join" not in similar._jdf.queryExecution().executedPlan().toString()


def test_screening_of_all_customers_runs(spark, small):
    found = customer_name_screening(spark, small)
    assert found.where("similarity < 0.4 OR similarity > 1 OR listed_name IS NULL").count() == 0
