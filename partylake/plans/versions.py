"""Jobs reading the versioned alias history: change counts, views, restores and gold.

All of them read the history that ``plans.history`` builds from every pull
(one stage-audit-publish run per pull), through the publish log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partylake.functions.names import display_name
from partylake.operators import decode as D
from partylake.plans import history as H
from partylake.plans.common import with_codes
from partylake.session import table_dir
from partylake.sources.sinks import replace_table
from partylake.sources.tables import read_feed

OUTPUT_COLUMNS = H.HISTORY_COLUMNS


def silver_alias_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The SCD-2 alias history after every pull, as readers of the published table see it."""
    store = H.built_history(spark, base_dir)
    return H.published_history(spark, store).select(*OUTPUT_COLUMNS)


def change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every recorded change of the loads that the current history consists of."""
    return H.published_changes(spark, H.built_history(spark, base_dir))


def snapshot_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of inserts, updates (by triggering section) and deletes per pull."""
    return (change_log(spark, base_dir)
            .groupBy("extraction_timestamp", "action", "update_type")
            .agg(F.count("*").alias("changes")))


def changes_by_update_type(spark: SparkSession, base_dir: str, update_type: str = "DOCUMENTS",
                           profile_id: int | None = None) -> DataFrame:
    """Recorded alias updates of one update type (and optionally one profile) across all loads."""
    changes = change_log(spark, base_dir).where((F.col("action") == "update") &
                                                (F.col("update_type") == F.lit(update_type)))
    if profile_id is not None:
        changes = changes.where(F.col("profile_id") == F.lit(profile_id))
    return changes.select("extraction_timestamp", "profile_id", "identity_id", "alias_type_value", "is_primary",
                          "documented_names", "version")


def record_history(spark: SparkSession, base_dir: str, profile_id: int | None = None) -> DataFrame:
    """Every version, closed or active, of one profile's aliases.

    Without a profile, the profile with the most history rows is shown (a
    party that changed most often).
    """
    history = silver_alias_history(spark, base_dir)
    if profile_id is None:
        top = (history.groupBy("profile_id").count()
               .orderBy(F.col("count").desc(), F.col("profile_id")).select("profile_id").first())
        profile_id = top[0] if top else None
    if profile_id is None:
        return history.where(F.lit(False))
    return history.where(F.col("profile_id") == F.lit(profile_id))


def scd1_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current state only: the active aliases, replaced in full on each load and read back."""
    active = silver_alias_history(spark, base_dir).where(F.col("active_flag") == "Y").select(
        *D.ALIAS_COLUMNS, "version", "updated_at")
    return replace_table(active, table_dir(spark, "scd1_current", base_dir))


def as_of_restore(spark: SparkSession, base_dir: str, as_of=None, publish: bool = False) -> DataFrame:
    """The history as published at time ``as_of`` (default: now, i.e. the current history).

    Runs are named by their pull minute, so the state at ``as_of`` is that
    after the last published run at or before it, even if a restore took that
    run back later.  With ``publish`` that run becomes the current one again.
    """
    store = H.built_history(spark, base_dir)
    run = None if as_of is None else spark.range(1).select(H.run_id(F.lit(as_of))).first()[0]
    line = H.line_as_of(spark, store, run)
    if publish and line and not H.restore(spark, store, line[-1]["run_id"]):
        raise RuntimeError("another session has published a run meanwhile")
    return H.run_view(spark, store, line).select(*OUTPUT_COLUMNS)


def publish_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The publish log after staging, auditing and publishing every pull in order."""
    store = H.built_history(spark, base_dir)
    return H.publish_log(spark, store)


def list_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored runs of the history table with their row counts and publish state."""
    store = H.built_history(spark, base_dir)
    return H.list_runs(spark, store)


def _identity_documents(spark: SparkSession, base_dir: str, pull=None) -> DataFrame:
    """Per identity of a pull (default: the latest): its decoded documents as JSON text."""
    docs = read_feed(spark, base_dir, "id_reg_documents", pull=pull)
    decoded = with_codes(docs, spark, base_dir, D.DOCUMENT_KINDS)
    rows = decoded.select(*D.decode_document_columns()).where(F.col("identity_id").isNotNull())
    return rows.groupBy("identity_id").agg(F.to_json(F.array_sort(F.collect_list(F.struct(
        "document_type", "registration_number", "issuing_country", "validity")))).alias("DOCUMENTS"))


def gold_cdm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flat business table: one row per active alias, replaced in full on each load.

    Primary aliases carry their identity's documents of the latest pull.
    """
    store = H.built_history(spark, base_dir)
    active = H.published_history(spark, store).where(F.col("active_flag") == "Y")
    return replace_table(gold_rows(spark, base_dir, active), table_dir(spark, "gold_cdm", base_dir))


def gold_rows(spark: SparkSession, base_dir: str, active: DataFrame, pull=None) -> DataFrame:
    """The flat business rows of the active aliases, with the documents of a pull (default: the latest)."""
    docs = _identity_documents(spark, base_dir, pull)
    joined = active.join(docs, "identity_id", "left")
    record_sub_type = (F.when((F.col("party_type") == "Entity") & ~F.col("party_sub_type").isin("Vessel", "Aircraft"),
                              F.lit("Company")).otherwise(F.col("party_sub_type")))
    return joined.select(
        F.col("profile_id").alias("OFAC_RISK_ID"),
        F.col("app_profile_id").alias("UNIQUE_RISK_ID"),
        F.col("alias_id").alias("ALIAS_ID"),
        F.lit("OFAC SDN").alias("ITEM_OWNER"),
        F.lit("SDN").alias("OFAC_TYPE"),
        F.lit("Downloaded from US Treasury Website").alias("DESCRIPTION"),
        display_name(F.try_element_at(F.col("documented_names"), F.lit(1))).alias("NAME"),
        F.when(F.col("is_primary"), F.col("DOCUMENTS")).alias("DOCUMENTS"),
        F.to_timestamp(F.concat(F.col("updated_at"), F.lit("Z")), "yyyy-MM-dd HH:mm:ssX").alias("LAST_UPDATE_DATE"),
        F.when(F.col("party_type") == "Individual", F.lit("I")).otherwise(F.lit("E")).alias("RECORD_TYPE"),
        record_sub_type.alias("RECORD_SUB_TYPE"),
    )


def gold_record_type_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active aliases and distinct profiles per record type and sub-type of the flat gold table."""
    return (gold_cdm(spark, base_dir).groupBy("RECORD_TYPE", "RECORD_SUB_TYPE")
            .agg(F.count("*").alias("aliases"), F.countDistinct("OFAC_RISK_ID").alias("profiles")))


def profile_change_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per profile and pull with changes: inserted, updated and closed aliases and what triggered updates.

    Explains each recorded update of a party at a glance: which sections
    (documents, features, sanctions entries, relationships) changed when.
    """
    changes = change_log(spark, base_dir)
    return changes.groupBy("profile_id", "extraction_timestamp").agg(
        F.count_if(F.col("action") == "insert").alias("inserts"),
        F.count_if(F.col("action") == "update").alias("updates"),
        F.count_if(F.col("action") == "delete").alias("deletes"),
        F.array_sort(F.collect_set("update_type")).alias("update_types"))
