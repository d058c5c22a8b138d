"""Nested profile layers: one record per profile, sections consistent with the flat jobs."""

from __future__ import annotations

from pyspark.sql import functions as F

from partylake.plans import explore, profiles, silver


def test_one_record_per_profile_with_consistent_sections(spark, odd):
    p = profiles.silver_profiles(spark, odd)
    assert p.count() == p.select("profile_id").distinct().count()
    aliases = silver.silver_alias_refresh(spark, odd)
    nested = p.select(F.sum(F.size(F.coalesce("aliases", F.array()))).alias("n")).first()["n"]
    assert nested == aliases.count()
    counts = {r["profile_id"]: r["documents"] for r in explore.parties_with_document_type(spark, odd).collect()}
    nested_counts = {r["profile_id"]: r["n"] for r in p.select(
        "profile_id", F.size(F.filter(F.coalesce("id_documents", F.array()),
                                      lambda d: d.getField("document_type") == "Passport")).alias("n"))
        .where("n > 0").collect()}
    assert nested_counts == counts


def test_gold_and_export(spark, odd):
    g = profiles.gold_profiles(spark, odd)
    names = g.select(F.sum(F.size("names")).alias("n")).first()["n"]
    docs = g.select(F.sum(F.aggregate(F.coalesce("aliases", F.array()), F.lit(0),
                                      lambda acc, a: acc + F.size(a.getField("documented_names")))).alias("n")).first()["n"]
    assert names == docs
    assert g.where(F.exists("names", lambda m: ~m.getItem("category").isin("strong", "weak"))).count() == 0
    wanted = [r[0] for r in g.select("profile_id").orderBy("profile_id").limit(3).collect()]
    out = profiles.profile_json_export(spark, odd, wanted)
    assert sorted(r[0] for r in out.select("profile_id").collect()) == sorted(wanted)
