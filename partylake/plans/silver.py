"""Silver layer: the flat alias table of a pull and the sections that version it.

An alias row carries its decoded types and names.  Primary aliases also carry
four section fingerprints (documents, features, sanctions entries and
relationships) so that the history job can tell whether anything behind a
party changed between pulls.  Sections are compared by content, ignoring
element order and exact repeats, and fingerprints are plain aggregates (see
``functions.keys.set_fingerprint``), so no section is ever gathered into one
list to be hashed.

The snapshot functions work on a set of pulls at once (keyed by
``pulled_at``): decoding every pending pull in one pass scans each table once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partylake.functions import keys as K
from partylake.operators import decode as D
from partylake.operators.codes import drop_dictionary
from partylake.operators.joins import salted_join
from partylake.plans.common import with_codes
from partylake.session import table_dir
from partylake.sources.sinks import replace_table
from partylake.sources.tables import read_feed, read_table, resolve_pull, slim_profiles

LINEAGE = ("pulled_at", "input_file")
SECTION_HASHES = ["documents_hash", "features_hash", "sanctions_hash", "relationships_hash"]


def _feed(spark: SparkSession, base_dir: str, table: str, pull=None, after=None, all_pulls=False,
          profile_fields: list[str] | None = None) -> DataFrame:
    project = None
    if profile_fields is not None:
        project = ["_FixedRef", "_DeltaAction", "Comment", "pulled_at", "input_file", slim_profiles(profile_fields)]
    return read_feed(spark, base_dir, table, pull=pull, after=after, all_pulls=all_pulls, project=project)


def pull_aliases(spark: SparkSession, base_dir: str, pull=None, after=None, all_pulls=False) -> DataFrame:
    """Distinct decoded alias rows, with keys, of one pull or of a set of pulls."""
    parties = _feed(spark, base_dir, "party_pulls", pull, after, all_pulls,
                    profile_fields=["_ID", "_PartySubTypeID", "Identity"])
    profiles = D.explode_profiles(parties)
    decoded = with_codes(profiles, spark, base_dir, D.ALIAS_KINDS, pull)
    aliases = D.distinct_aliases(drop_dictionary(D.alias_rows(decoded)), ["pulled_at"])
    return aliases.select(
        "pulled_at", *D.ALIAS_COLUMNS, "app_profile_id", "fixed_ref", "is_low_quality",
        K.alias_hash(*[F.col(c) for c in D.ALIAS_COLUMNS]).alias("alias_hash"),
        K.alias_id(F.col("profile_id"), F.col("identity_id"), F.col("alias_type_value"),
                   F.col("documented_names")).alias("alias_id"),
    )


def silver_alias_refresh(spark: SparkSession, base_dir: str, pull=None) -> DataFrame:
    """The flat alias table of one pull (default: the latest), replaced in full and read back."""
    pull = resolve_pull(read_table(spark, base_dir, "party_pulls").select("pulled_at"), pull)
    aliases = pull_aliases(spark, base_dir, pull).select(*D.ALIAS_COLUMNS, "app_profile_id")
    return replace_table(aliases, table_dir(spark, "silver_alias_refresh", base_dir))


def _content(df: DataFrame) -> F.Column:
    """A row's content without its lineage columns."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns if c not in LINEAGE])


def _with_content(df: DataFrame, spark: SparkSession, base_dir: str, kinds: list[str], decoded: list[F.Column], pull=None) -> DataFrame:
    """Adds ``content``: the row and what its codes lead to in the dictionary of its pull."""
    content = F.struct(_content(df).alias("row"), F.struct(*decoded).alias("decoded"))
    return with_codes(df, spark, base_dir, kinds, pull).select(*df.columns, content.alias("content"))


def section_fingerprints(spark: SparkSession, base_dir: str, primary_names: DataFrame, pull=None, after=None,
                         all_pulls=False) -> dict[str, DataFrame]:
    """Per-(pull, key) fingerprints of the four sections.

    ``primary_names`` holds ``(pulled_at, profile_id, documented_names)`` of
    the primary aliases; relationship elements carry their target's names, so
    renaming a target changes the source's fingerprint.  Codes count with the
    labels that their own pull's dictionary gives them.
    """
    scope = dict(pull=pull, after=after, all_pulls=all_pulls)
    docs = _with_content(_feed(spark, base_dir, "id_reg_documents", **scope), spark, base_dir, D.DOCUMENT_KINDS,
                         D.decode_document_columns(), pull)
    documents = K.set_fingerprint(
        docs.select("pulled_at", F.col("_IdentityID").alias("identity_id"), K.element_digest(F.col("content")).alias("h"))
        .where(F.col("identity_id").isNotNull()), ["pulled_at", "identity_id"], name="documents_hash")

    parties = _feed(spark, base_dir, "party_pulls", profile_fields=["_ID", "Feature"], **scope)
    profiles = D.explode_profiles(parties).select("pulled_at", F.col("profile._ID").alias("profile_id"), "profile") \
        .where(F.col("profile_id").isNotNull())
    feature_elems = (with_codes(profiles, spark, base_dir, D.FEATURE_KINDS, pull)
                     .select("pulled_at", "profile_id", F.explode(F.arrays_zip(
                         F.col("profile.Feature").alias("row"), D.decode_features("profile.Feature").alias("decoded"))).alias("f"))
                     .select("pulled_at", "profile_id", K.element_digest(F.col("f")).alias("h")))
    location_ids = F.flatten(F.transform(
        F.flatten(F.transform(F.coalesce(F.col("profile.Feature"), F.array()),
                              lambda f: F.coalesce(f.getField("FeatureVersion"), F.array()))),
        lambda v: F.transform(F.coalesce(v.getField("VersionLocation"), F.array()),
                              lambda loc: loc.getField("_LocationID"))))
    location_refs = (profiles.select("pulled_at", "profile_id", F.explode(location_ids).alias("location_id"))
                     .where(F.col("location_id").isNotNull()).distinct())
    locations = _with_content(_feed(spark, base_dir, "feed_locations", **scope), spark, base_dir, D.LOCATION_KINDS,
                              D.decode_location_columns(), pull)
    location_digests = locations.select("pulled_at", F.col("_ID").alias("location_id"),
                                        K.element_digest(F.col("content")).alias("h"))
    location_elems = (location_refs.join(location_digests, ["pulled_at", "location_id"], "left")
                      .select("pulled_at", "profile_id", F.coalesce(F.col("h"), K.element_digest(
                          F.struct(F.col("location_id").alias("missing_location")))).alias("h")))
    features = K.set_fingerprint(feature_elems.unionByName(location_elems), ["pulled_at", "profile_id"],
                                 name="features_hash")

    entries = _with_content(_feed(spark, base_dir, "sanctions_entries", **scope), spark, base_dir, D.SANCTIONS_KINDS,
                            D.decode_sanctions_entry_columns(), pull)
    sanctions = K.set_fingerprint(
        entries.select("pulled_at", F.col("_ProfileID").alias("profile_id"),
                       K.element_digest(F.col("content")).alias("h"))
        .where(F.col("profile_id").isNotNull()), ["pulled_at", "profile_id"], name="sanctions_hash")

    rels = _with_content(_feed(spark, base_dir, "profile_relationships", **scope), spark, base_dir, D.RELATIONSHIP_KINDS,
                         D.decode_relationship_columns(), pull)
    links = rels.select("pulled_at", F.col("_FromProfileID").alias("from_profile_id"),
                        F.col("_ToProfileID").alias("target_id"), F.col("content").alias("link"))
    targets = primary_names.select("pulled_at", F.col("profile_id").alias("target_id"),
                                   F.to_json("documented_names").alias("target_names"))
    # One hub profile is the target of a large share of links: salt it.
    with_targets = salted_join(links, targets, ["pulled_at", "target_id"], "left")
    relationships = K.set_fingerprint(
        with_targets.select("pulled_at", F.col("from_profile_id").alias("profile_id"),
                            K.element_digest(F.struct("link", "target_names")).alias("h")),
        ["pulled_at", "profile_id"], name="relationships_hash")
    return {"documents": documents, "features": features, "sanctions": sanctions, "relationships": relationships}


def pull_snapshots(spark: SparkSession, base_dir: str, pull=None, after=None, all_pulls=False,
                   aliases: DataFrame | None = None) -> DataFrame:
    """Alias rows per pull; primary aliases carry their four section fingerprints.

    ``aliases`` may be passed in already stored, so the decoded alias rows are
    not recomputed for the relationship targets.
    """
    scope = dict(pull=pull, after=after, all_pulls=all_pulls)
    aliases = pull_aliases(spark, base_dir, **scope) if aliases is None else aliases
    primary_names = aliases.where("is_primary").select("pulled_at", "profile_id", "documented_names")
    sections = section_fingerprints(spark, base_dir, primary_names, **scope)
    primary = (aliases.where("is_primary")
               .join(sections["documents"], ["pulled_at", "identity_id"], "left")
               .join(sections["features"], ["pulled_at", "profile_id"], "left")
               .join(sections["sanctions"], ["pulled_at", "profile_id"], "left")
               .join(sections["relationships"], ["pulled_at", "profile_id"], "left"))
    others = aliases.where(~F.col("is_primary"))
    return primary.unionByName(others, allowMissingColumns=True)


def section_hashes(spark: SparkSession, base_dir: str, pull=None) -> DataFrame:
    """Per profile of a pull: fingerprints of its documents, features, sanctions and relationships."""
    pull = resolve_pull(read_table(spark, base_dir, "party_pulls").select("pulled_at"), pull)
    snapshot = pull_snapshots(spark, base_dir, pull=pull).where("is_primary")
    return (snapshot.select("profile_id", "identity_id", *SECTION_HASHES)
            .dropDuplicates(["profile_id", "identity_id"]))


def alias_keys(spark: SparkSession, base_dir: str, pull=None) -> DataFrame:
    """Each alias of a pull with its identity key (alias_id) and change fingerprint (alias_hash)."""
    pull = resolve_pull(read_table(spark, base_dir, "party_pulls").select("pulled_at"), pull)
    return pull_aliases(spark, base_dir, pull).select(*D.ALIAS_COLUMNS, "alias_id", "alias_hash")


def alias_document_coverage(spark: SparkSession, base_dir: str, pull=None) -> DataFrame:
    """How a pull's aliases and identity documents match on identity (full outer join counts)."""
    pull = resolve_pull(read_table(spark, base_dir, "party_pulls").select("pulled_at"), pull)
    aliases = pull_aliases(spark, base_dir, pull).select("identity_id", F.lit(True).alias("_a"))
    docs = _feed(spark, base_dir, "id_reg_documents", pull=pull).select(
        F.col("_IdentityID").alias("identity_id"), F.lit(True).alias("_d"))
    joined = aliases.join(docs, "identity_id", "full")
    return joined.agg(
        F.count("*").alias("total_rows"),
        F.count_if(F.col("_a").isNotNull() & F.col("_d").isNotNull()).alias("matched"),
        F.count_if(F.col("_d").isNull()).alias("aliases_without_document"),
        F.count_if(F.col("_a").isNull()).alias("documents_without_alias"))
