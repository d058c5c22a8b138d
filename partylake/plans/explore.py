"""Exploration jobs over one pull of the feed (default: the latest pull).

These answer the day-to-day questions asked of a pull: which profiles are
individuals, who holds several passports, which features carry details, how
many rows each stage has.  Each job reads only the pull it needs; the pull
filter is a literal on ``pulled_at`` that reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partylake.functions.keys import extraction_timestamp, run_id, updated_at_text
from partylake.functions.names import display_name
from partylake.functions.text import bracket_sections as split_sections
from partylake.functions.text import key_value_pairs
from partylake.operators import decode as D
from partylake.operators.windows import ordered_row_number
from partylake.plans.common import with_codes
from partylake.sources.tables import read_feed, read_table, resolve_pull, slim_profiles


def _pull_of(spark: SparkSession, base_dir: str, table: str, pull=None):
    return resolve_pull(read_table(spark, base_dir, table).select("pulled_at"), pull)


def _profiles(spark: SparkSession, base_dir: str, pull, fields: list[str] | None = None) -> DataFrame:
    """Distinct profiles of one pull: (pulled_at, fixed_ref, profile_id, profile).

    With ``fields`` only those profile fields are read.
    """
    project = None
    if fields is not None:
        project = ["_FixedRef", "_DeltaAction", "Comment", "pulled_at", "input_file",
                   slim_profiles(sorted(set(fields) | {"_ID"}))]
    parties = read_feed(spark, base_dir, "party_pulls", pull=pull, project=project)
    profiles = D.explode_profiles(parties).select(
        "pulled_at", "fixed_ref", F.col("profile._ID").alias("profile_id"), "profile")
    return profiles.where(F.col("profile_id").isNotNull()).dropDuplicates(["profile_id"])


def profiles_by_party_type(spark: SparkSession, base_dir: str, party_type: str = "Individual",
                           pull=None) -> DataFrame:
    """Profiles of one party type (exact label) in a pull, with their sub-type."""
    pull = _pull_of(spark, base_dir, "party_pulls", pull)
    profiles = _profiles(spark, base_dir, pull, ["_PartySubTypeID"]).select(
        "pulled_at", "profile_id", F.col("profile._PartySubTypeID").alias("s"))
    typed = with_codes(profiles, spark, base_dir, D.PARTY_KINDS, pull)
    return (typed.where(D.party_type(F.col("s")) == F.lit(party_type))
            .select("profile_id", D.party_sub_type(F.col("s")).alias("party_sub_type")))


def _identity_owners(profiles: DataFrame) -> DataFrame:
    """(identity_id, profile_id) pairs of a pull's profiles."""
    return (profiles.select("profile_id", F.explode("profile.Identity._ID").alias("identity_id"))
            .where(F.col("identity_id").isNotNull()).distinct())


def documents_of_type(spark: SparkSession, base_dir: str, document_type: str, pull) -> DataFrame:
    """Per profile, the number of distinct documents of one type (exact label) in a pull."""
    docs = read_feed(spark, base_dir, "id_reg_documents", pull=pull)
    typed = with_codes(docs, spark, base_dir, ["IDRegDocType"], pull)
    # Keep one row per distinct document: its whole-row digest identifies it.
    wanted = (typed.where(D.label("IDRegDocType", F.col("_IDRegDocTypeID")) == F.lit(document_type))
              .select(F.col("_IdentityID").alias("identity_id"),
                      F.md5(F.to_json(F.struct(*[F.col(c) for c in docs.columns]))).alias("doc_digest")))
    owners = _identity_owners(_profiles(spark, base_dir, pull, ["Identity"]))
    held = wanted.join(owners, "identity_id")
    return (held.select("profile_id", "doc_digest").distinct()
            .groupBy("profile_id").agg(F.count("*").alias("documents")))


def parties_with_document_type(spark: SparkSession, base_dir: str, document_type: str = "Passport",
                               pull=None) -> DataFrame:
    """Profiles holding at least one document of a type, with how many they hold."""
    pull = _pull_of(spark, base_dir, "party_pulls", pull)
    return documents_of_type(spark, base_dir, document_type, pull)


def _primary_name() -> F.Column:
    """Display name of the first identity's first primary alias's first documented name."""
    identity = "try_element_at(profile.Identity, 1)"
    primary = f"try_element_at(filter(coalesce({identity}.Alias, array()), a -> coalesce(a._Primary, false)), 1)"
    names = D.documented_names_sql(primary, f"{identity}.NamePartGroups.MasterNamePartGroup")
    return F.when(F.expr(f"{primary} is not null"), display_name(F.try_element_at(F.expr(names), F.lit(1))))


def multi_passport_parties(spark: SparkSession, base_dir: str, pull=None) -> DataFrame:
    """Parties holding more than one passport, with display name and passport count."""
    pull = _pull_of(spark, base_dir, "party_pulls", pull)
    counts = documents_of_type(spark, base_dir, "Passport", pull).where(F.col("documents") > 1)
    profiles = _profiles(spark, base_dir, pull, ["Identity"]).join(counts, "profile_id", "left_semi")
    named = with_codes(profiles, spark, base_dir, D.ALIAS_KINDS, pull)
    return (named.select("profile_id", _primary_name().alias("name"))
            .join(counts, "profile_id")
            .select("profile_id", "name", F.col("documents").alias("passport_count")))


def parties_with_feature_details(spark: SparkSession, base_dir: str, pull=None) -> DataFrame:
    """Profiles with feature versions that carry details, and how many such versions."""
    pull = _pull_of(spark, base_dir, "party_pulls", pull)
    profiles = _profiles(spark, base_dir, pull, ["Feature"])
    versions = F.flatten(F.transform(F.coalesce(F.col("profile.Feature"), F.array()),
                                     lambda f: F.coalesce(f.getField("FeatureVersion"), F.array())))
    with_details = F.filter(versions, lambda v: F.size(F.coalesce(v.getField("VersionDetail"), F.array())) > 0)
    ids = F.array_distinct(F.filter(F.transform(with_details, lambda v: v.getField("_ID")),
                                    lambda i: i.isNotNull()))
    counted = profiles.select("profile_id", F.size(ids).alias("versions_with_details"),
                              F.size(with_details).alias("_n"))
    return counted.where(F.col("_n") > 0).drop("_n")


def feature_detail_flatten(spark: SparkSession, base_dir: str, detail_type: str = "TEXT",
                           pull=None) -> DataFrame:
    """One row per version detail of a chosen detail type, with readable feature types."""
    pull = _pull_of(spark, base_dir, "party_pulls", pull)
    profiles = _profiles(spark, base_dir, pull, ["Feature"])
    features = profiles.select("pulled_at", "profile_id", F.explode("profile.Feature").alias("f"))
    versions = features.select("*", F.explode("f.FeatureVersion").alias("v"))
    details = versions.select("*", F.posexplode("v.VersionDetail").alias("pos", "d"))
    typed = with_codes(details, spark, base_dir, ["DetailType", "FeatureType"], pull)
    return (typed.where(D.label("DetailType", F.col("d._DetailTypeID")) == F.lit(detail_type))
            .select("profile_id", F.col("f._ID").alias("feature_id"), F.col("v._ID").alias("feature_version_id"),
                    (F.col("pos") + 1).alias("detail_index"),
                    D.label("FeatureType", F.col("f._FeatureTypeID")).alias("feature_type"),
                    F.col("d._DetailReferenceID").cast("string").alias("detail_reference_id"),
                    F.col("d._VALUE").alias("value")))


def feed_stage_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parties, profiles, aliases, primary aliases and documents of every pull."""
    # Aliases are counted where they are read: only numbers are shuffled.
    aliases = F.transform(F.col("Profile.Identity"), lambda ids: F.flatten(F.transform(
        F.coalesce(ids, F.array()), lambda i: F.array_distinct(F.coalesce(i.getField("Alias"), F.array())))))
    counted = F.arrays_zip(F.col("Profile._ID").alias("profile_id"), F.transform(aliases, lambda a: F.struct(
        F.size(a).alias("aliases"), F.size(F.filter(a, lambda x: F.coalesce(x.getField("_Primary"), F.lit(False)))).alias("primary")))
        .alias("n"))
    parties = read_table(spark, base_dir, "party_pulls").select("pulled_at", "_FixedRef", counted.alias("profiles"))
    party_counts = parties.groupBy("pulled_at").agg(F.countDistinct("_FixedRef").alias("parties"))
    profiles = (parties.select("pulled_at", F.explode("profiles").alias("p")).select("pulled_at", "p.profile_id", "p.n")
                .where(F.col("profile_id").isNotNull()).dropDuplicates(["pulled_at", "profile_id"]))
    profile_counts = profiles.groupBy("pulled_at").agg(
        F.count("*").alias("profiles"), F.sum("n.aliases").alias("aliases"), F.sum("n.primary").alias("primary_aliases"))
    docs = read_feed(spark, base_dir, "id_reg_documents", all_pulls=True)
    doc_counts = docs.groupBy("pulled_at").agg(F.count("*").alias("documents"))
    out = party_counts.join(profile_counts, "pulled_at", "left").join(doc_counts, "pulled_at", "left")
    return out.select("pulled_at", "parties",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ["profiles", "aliases", "primary_aliases", "documents"]])


def first_profiles(spark: SparkSession, base_dir: str, n: int = 20, pull=None) -> DataFrame:
    """The n smallest profile IDs of a pull with their reference and alias count (a top-n report)."""
    pull = _pull_of(spark, base_dir, "party_pulls", pull)
    profiles = _profiles(spark, base_dir, pull, ["Identity"])
    alias_count = F.aggregate(F.coalesce(F.col("profile.Identity"), F.array()), F.lit(0).cast("bigint"),
                              lambda acc, i: acc + F.size(F.coalesce(i.getField("Alias"), F.array())))
    return (profiles.select("profile_id", F.col("fixed_ref"), alias_count.alias("alias_count"))
            .orderBy("profile_id").limit(n))


def bracket_sections(spark: SparkSession, base_dir: str, pull=None) -> DataFrame:
    """Profile remarks split into sections headed by bracketed source names."""
    pull = _pull_of(spark, base_dir, "party_pulls", pull)
    profiles = _profiles(spark, base_dir, pull, ["Comment"])
    comments = profiles.select("profile_id", F.posexplode("profile.Comment").alias("pos", "text")) \
        .where(F.col("text").isNotNull())
    sections = comments.select("profile_id", (F.col("pos") + 1).alias("comment_index"),
                               F.inline(split_sections(F.col("text"))))
    return sections.select("profile_id", "comment_index", "section_key", "section_values")


def key_value_extract(spark: SparkSession, base_dir: str, pull=None) -> DataFrame:
    """key=value and key={...} pairs of every feature version comment of a pull."""
    pull = _pull_of(spark, base_dir, "party_pulls", pull)
    profiles = _profiles(spark, base_dir, pull, ["Feature"])
    versions = F.flatten(F.transform(F.coalesce(F.col("profile.Feature"), F.array()),
                                     lambda f: F.coalesce(f.getField("FeatureVersion"), F.array())))
    rows = profiles.select("profile_id", F.explode(versions).alias("v"))
    return (rows.select("profile_id", F.col("v._ID").alias("feature_version_id"),
                        key_value_pairs(F.col("v.Comment")).alias("pairs"))
            .dropDuplicates(["profile_id", "feature_version_id"]))


def document_sequence_ids(spark: SparkSession, base_dir: str, pull=None) -> DataFrame:
    """Documents numbered per identity in a fixed order, with readable sequence keys."""
    pull = _pull_of(spark, base_dir, "id_reg_documents", pull)
    docs = read_feed(spark, base_dir, "id_reg_documents", pull=pull).select(
        F.col("_IdentityID").alias("identity_id"), F.col("_ID").alias("document_id"),
        F.col("IDRegistrationNo._VALUE").alias("reg_no"), F.col("_IDRegDocTypeID").alias("type_id"))
    numbered = ordered_row_number(docs, "identity_id",
                                  [F.col("document_id").asc(), F.col("reg_no").asc_nulls_first(),
                                   F.col("type_id").asc()], "n")
    return numbered.select("identity_id", "document_id", F.col("n").cast("int").alias("n"),
                           F.concat(F.col("identity_id").cast("string"), F.lit("_"),
                                    F.col("n").cast("string")).alias("sequence_id"))


def multi_relationship_profiles(spark: SparkSession, base_dir: str, n: int = 1, pull=None) -> DataFrame:
    """Profiles with more than n outgoing plus incoming relationships in a pull."""
    pull = _pull_of(spark, base_dir, "profile_relationships", pull)
    rels = read_feed(spark, base_dir, "profile_relationships", pull=pull)
    ends = rels.select(F.explode(F.array(
        F.struct(F.col("_FromProfileID").alias("profile_id"), F.lit("out").alias("dir"), F.col("_ID").alias("rid")),
        F.struct(F.col("_ToProfileID").alias("profile_id"), F.lit("in").alias("dir"), F.col("_ID").alias("rid")),
    )).alias("e")).select("e.*")
    counts = ends.groupBy("profile_id").agg(
        F.countDistinct(F.when(F.col("dir") == "out", F.col("rid"))).alias("outgoing"),
        F.countDistinct(F.when(F.col("dir") == "in", F.col("rid"))).alias("incoming"))
    return counts.where(F.col("outgoing") + F.col("incoming") > n)


def load_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minute-precision load stamps and run name of every pull."""
    pulls = read_table(spark, base_dir, "party_pulls").select("pulled_at").distinct()
    ts = F.col("pulled_at")
    return pulls.select("pulled_at", extraction_timestamp(ts).alias("extraction_timestamp"),
                        updated_at_text(ts).alias("updated_at"), run_id(ts).alias("run_id"))


def relationship_hub_report(spark: SparkSession, base_dir: str, n: int = 10, pull=None) -> DataFrame:
    """The n profiles with the most incoming links in a pull, with their share of all links (a top-n report).

    Hub parties (one target can hold a large share of all links) are where
    relationship changes ripple furthest: renaming a hub changes the
    relationship fingerprint of every party linked to it.
    """
    pull = _pull_of(spark, base_dir, "profile_relationships", pull)
    rels = read_feed(spark, base_dir, "profile_relationships", pull=pull).select("_ID", "_ToProfileID").distinct()
    total = rels.select("_ID").distinct().count()
    incoming = rels.groupBy(F.col("_ToProfileID").alias("profile_id")).agg(F.countDistinct("_ID").alias("incoming"))
    top = incoming.orderBy(F.col("incoming").desc(), F.col("profile_id")).limit(n)
    return top.select("profile_id", "incoming",
                      (F.col("incoming") / F.lit(max(total, 1))).cast("double").alias("share_of_links"))
