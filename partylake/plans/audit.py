"""Feed integrity audit and row fingerprints.

The audit checks each pull against the feed's declared keys and references
and reports violation counts per (pull, entity, check), zero included.  The
publish step can block a pull whose counts exceed configured limits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partylake.functions.keys import row_fingerprint as fingerprint_rows
from partylake.sources.tables import read_table

FEED_TABLES = ["party_pulls", "id_reg_documents", "feed_locations", "sanctions_entries", "profile_relationships"]
KEY_OF = {"party_pulls": "_FixedRef"}


def _per_pull(pulls: DataFrame, counts: DataFrame, entity: str, check: str) -> DataFrame:
    """Counts for every pull, zero where the check found nothing."""
    return (pulls.join(counts, "pulled_at", "left")
            .select("pulled_at", F.lit(entity).alias("entity"), F.lit(check).alias("check_name"),
                    F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations")))


def _digest(df: DataFrame) -> Column:
    """A row's identity for counting: MD5 of its JSON text (only this travels through shuffles)."""
    return F.md5(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])))


def feed_integrity_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violation counts of every pull per entity and check.

    Rows are compared through a digest, so counting distinct rows shuffles
    a digest and a few keys per row rather than whole nested rows.
    """
    tables = {t: read_table(spark, base_dir, t) for t in FEED_TABLES}
    pulls = reduce(DataFrame.unionByName, [df.select("pulled_at") for df in tables.values()]).distinct()
    keyed = {t: df.select("pulled_at", F.col(KEY_OF.get(t, "_ID")).alias("key"), _digest(df).alias("row"),
                          *([F.col("_IdentityID")] if t == "id_reg_documents" else []),
                          *([F.col("_ProfileID")] if t == "sanctions_entries" else []),
                          *([F.col("_ToProfileID")] if t == "profile_relationships" else []))
             for t, df in tables.items()}
    distinct = {t: df.dropDuplicates(["pulled_at", "row"]) for t, df in keyed.items()}
    out = []
    for t in FEED_TABLES:
        rows = keyed[t].groupBy("pulled_at").agg(F.count("*").alias("n"))
        uniq = distinct[t].groupBy("pulled_at").agg(F.count("*").alias("u"))
        repeated = rows.join(uniq, "pulled_at").select("pulled_at", (F.col("n") - F.col("u")).alias("violations"))
        out.append(_per_pull(pulls, repeated, t, "repeated_row"))
        dup = (distinct[t].groupBy("pulled_at", "key").count().where(F.col("count") > 1)
               .groupBy("pulled_at").agg(F.count("*").alias("violations")))
        out.append(_per_pull(pulls, dup, t, "duplicate_id"))

    profiles = tables["party_pulls"].select("pulled_at", F.explode("Profile").alias("p"))
    profile_ids = profiles.select("pulled_at", F.col("p._ID").alias("ref")).where(F.col("ref").isNotNull()).distinct()
    identity_ids = (profiles.select("pulled_at", F.explode("p.Identity._ID").alias("ref"))
                    .where(F.col("ref").isNotNull()).distinct())
    location_ids = tables["feed_locations"].select("pulled_at", F.col("_ID").alias("ref")).distinct()

    def dangling(refs: DataFrame, targets: DataFrame) -> DataFrame:
        return (refs.where(F.col("ref").isNotNull()).join(targets, ["pulled_at", "ref"], "left_anti")
                .groupBy("pulled_at").agg(F.count("*").alias("violations")))

    docs = distinct["id_reg_documents"].select("pulled_at", F.col("_IdentityID").alias("ref"))
    out.append(_per_pull(pulls, dangling(docs, identity_ids), "id_reg_documents", "dangling_identity"))
    versions = (profiles.select("pulled_at", F.explode("p.Feature").alias("f"))
                .select("pulled_at", F.explode("f.FeatureVersion").alias("v")))
    pairs = (versions.select("pulled_at", F.col("v._ID").alias("version_id"),
                             F.explode("v.VersionLocation._LocationID").alias("ref")).distinct())
    out.append(_per_pull(pulls, dangling(pairs, location_ids), "party_pulls", "dangling_location"))
    entries = distinct["sanctions_entries"].select("pulled_at", F.col("_ProfileID").alias("ref"))
    out.append(_per_pull(pulls, dangling(entries, profile_ids), "sanctions_entries", "dangling_profile"))
    links = distinct["profile_relationships"].select("pulled_at", F.col("_ToProfileID").alias("ref"))
    out.append(_per_pull(pulls, dangling(links, profile_ids), "profile_relationships", "dangling_target"))
    return reduce(DataFrame.unionByName, out)


def row_fingerprint(spark: SparkSession, base_dir: str) -> DataFrame:
    """SHA-256 of each sanctions entry row without its lineage, to compare archived pulls row by row."""
    entries = read_table(spark, base_dir, "sanctions_entries")
    hashed = fingerprint_rows(entries, ["pulled_at", "input_file"])
    return hashed.select("pulled_at", F.col("_ID").alias("entry_id"), F.col("_ProfileID").alias("profile_id"),
                         "row_hash")


def violations_by_pull(spark: SparkSession, base_dir: str) -> dict:
    """``{pulled_at: {"entity.check": violations}}`` for every pull (a small table, collected)."""
    out: dict = {}
    for r in feed_integrity_audit(spark, base_dir).collect():
        out.setdefault(r["pulled_at"], {})[f"{r['entity']}.{r['check_name']}"] = r["violations"]
    return out


def feed_audit_gate(spark: SparkSession, base_dir: str):
    """A publish hook: the feed-audit counts of a pull, to compare with configured limits."""
    counts = violations_by_pull(spark, base_dir)
    return lambda pull: counts.get(pull, {})
