"""Customer display formatting jobs (one output row per customer, no shuffle)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partylake.functions import formatting as fmt
from partylake.sources.tables import read_table


def _customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "customer_profiles")


def wrap_addresses(df: DataFrame) -> DataFrame:
    """Hold the past addresses one level deeper: ``addressDetails = {addresses: past_addresses}``."""
    return df.withColumn("addressDetails", F.struct(F.col("past_addresses").alias("addresses")))


def format_struct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Name, single address and contacts of each customer as display strings."""
    c = _customers(spark, base_dir)
    return c.select("customer_id", fmt.full_name(F.col("first_name"), F.col("last_name")).alias("full_name"),
                    fmt.address_text(F.col("address")).alias("formatted_address"),
                    fmt.contacts_text(F.col("contact_info")).alias("formatted_contact_info"))


def format_array(spark: SparkSession, base_dir: str) -> DataFrame:
    """Name, list of past addresses and contacts of each customer as display strings."""
    c = _customers(spark, base_dir)
    return c.select("customer_id", fmt.full_name(F.col("first_name"), F.col("last_name")).alias("full_name"),
                    fmt.addresses_text(F.col("past_addresses")).alias("formatted_addresses"),
                    fmt.contacts_text(F.col("contact_info")).alias("formatted_contact_info"))


def format_wrapped_array(spark: SparkSession, base_dir: str) -> DataFrame:
    """As :func:`format_array`, with the address list held inside a wrapping struct."""
    c = wrap_addresses(_customers(spark, base_dir))
    return c.select("customer_id", fmt.full_name(F.col("first_name"), F.col("last_name")).alias("full_name"),
                    fmt.addresses_text(F.col("addressDetails.addresses")).alias("formatted_addresses"),
                    fmt.contacts_text(F.col("contact_info")).alias("formatted_contact_info"))


def format_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Name, typed address book and contacts of each customer as display strings."""
    c = _customers(spark, base_dir)
    return c.select("customer_id", fmt.full_name(F.col("first_name"), F.col("last_name")).alias("full_name"),
                    fmt.address_book_text(F.col("address_book")).alias("addresses"),
                    fmt.contacts_text(F.col("contact_info")).alias("contact_info"))


def record_fanout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer fanned out into three numbered records of name and formatted addresses."""
    c = wrap_addresses(_customers(spark, base_dir))
    return c.select("customer_id", fmt.fan_out_records(F.col("first_name"), F.col("last_name"),
                                                       F.col("addressDetails.addresses")).alias("records"))
