"""Networks of listed parties that relationships connect over any number of steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partylake.operators.components import components
from partylake.operators.joins import salted_join
from partylake.sources.sinks import stored
from partylake.sources.tables import only_pull, read_table, resolve_pull


def networks(links: DataFrame) -> DataFrame:
    """``profile_id, network_id, network_size`` for every profile in ``links`` (from_id, to_id).

    A network is named by its smallest profile.  A link without one of its
    ends connects nothing; one from a profile to itself makes a network of one.
    """
    links = stored(links.where("from_id IS NOT NULL AND to_id IS NOT NULL").distinct(), "links")
    members = links.select(F.explode(F.array("from_id", "to_id")).alias("profile_id")).distinct()
    placed = stored(members.join(components(links), F.col("profile_id") == F.col("node"), "left")
                    .select("profile_id", F.coalesce("component", "profile_id").alias("network_id")), "networks")
    sizes = placed.groupBy("network_id").agg(F.count("*").alias("network_size"))
    # One network may hold most profiles, so its rows are spread over several tasks.
    return salted_join(placed, sizes, "network_id").select("profile_id", "network_id", "network_size")


def party_networks(spark: SparkSession, base_dir: str, pull=None) -> DataFrame:
    """Networks of a pull (default: the latest): who is connected to whom, directly or through others."""
    rows = read_table(spark, base_dir, "profile_relationships").select("pulled_at", "_FromProfileID", "_ToProfileID")
    return networks(only_pull(rows, resolve_pull(rows, pull))
                    .select(F.col("_FromProfileID").alias("from_id"), F.col("_ToProfileID").alias("to_id")))
