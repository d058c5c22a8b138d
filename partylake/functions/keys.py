"""Keys and fingerprints: application keys, alias digests, section hashes, load stamps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def app_profile_id(profile_id: Column) -> Column:
    """``APP_`` + lower-case hex MD5 of the profile ID in decimal; depends on the ID only."""
    return F.concat(F.lit("APP_"), F.md5(profile_id.cast("bigint").cast("string")))


def sorted_json_array(arr: Column) -> Column:
    """JSON text of an array with its elements sorted by their own JSON text.

    Element order and exact repeats do not change the result, so a section
    whose content is unchanged hashes equal however it was collected.
    """
    texts = F.transform(arr, lambda e: F.to_json(F.struct(e.alias("e"))))
    return F.when(arr.isNotNull(), F.array_join(F.array_sort(F.array_distinct(texts)), "\u0001"))


def section_hash(arr: Column) -> Column:
    """Order- and repeat-insensitive fingerprint of a nested section; null for null."""
    return F.md5(sorted_json_array(arr))


def row_fingerprint(df: DataFrame, exclude: list[str], name: str = "row_hash") -> DataFrame:
    """SHA-256 of every column but ``exclude``, as JSON text in column order."""
    cols = [F.col(f"`{c}`") for c in df.columns if c not in exclude]
    return df.withColumn(name, F.sha2(F.to_json(F.struct(*cols)), 256))


def utc_wall_clock(ts: Column) -> Column:
    """The timestamp shifted so that rendering it in the session time zone shows UTC."""
    return F.to_utc_timestamp(ts, F.current_timezone())


def minute_text(ts: Column, pattern: str) -> Column:
    """``ts`` in UTC truncated to the minute, formatted with ``pattern``."""
    return F.date_format(F.date_trunc("minute", utc_wall_clock(ts)), pattern)


def extraction_timestamp(ts: Column) -> Column:
    return minute_text(ts, "yyyy-MM-dd'T'HH:mm:ss")


def updated_at_text(ts: Column) -> Column:
    return minute_text(ts, "yyyy-MM-dd HH:mm:ss")


def run_id(ts: Column) -> Column:
    return minute_text(ts, "yyyyMMdd'T'HHmmss")


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.to_date(utc_wall_clock(ts))


def element_digest(value: Column) -> Column:
    """MD5 hex of the JSON text of one section element."""
    return F.md5(F.to_json(F.struct(value.alias("e"))))


def set_fingerprint(elements: DataFrame, keys: str | list[str], digest: str = "h", name: str = "hash") -> DataFrame:
    """Order- and repeat-insensitive fingerprint of each key's set of element digests.

    Distinct digests are summed as two 64-bit halves, so the fingerprint is an
    ordinary mergeable aggregate: a key holding a huge share of the elements
    is combined map-side like any sum, never collected into one list.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    halves = elements.select(*keys, digest).dropDuplicates(keys + [digest]).select(
        *keys,
        F.conv(F.substring(digest, 1, 16), 16, 10).cast("decimal(38,0)").alias("_h1"),
        F.conv(F.substring(digest, 17, 16), 16, 10).cast("decimal(38,0)").alias("_h2"),
    )
    sums = halves.groupBy(*keys).agg(F.sum("_h1").alias("_s1"), F.sum("_h2").alias("_s2"), F.count("*").alias("_n"))
    return sums.select(*keys, F.md5(F.concat_ws(":", F.col("_s1").cast("string"), F.col("_s2").cast("string"),
                                                  F.col("_n").cast("string"))).alias(name))


def alias_hash(*match_cols: Column) -> Column:
    """Change fingerprint of an alias: digest of the columns an alias is matched on."""
    return F.md5(F.to_json(F.struct(*match_cols)))


def alias_id(profile_id: Column, identity_id: Column, alias_type_value: Column, documented_names: Column) -> Column:
    """Identity key of an alias: digest of its IDs, type and a digest of its names."""
    return F.md5(F.to_json(F.struct(
        profile_id.alias("profile_id"), identity_id.alias("identity_id"),
        alias_type_value.alias("alias_type_value"),
        F.md5(F.to_json(documented_names)).alias("documented_names_hash"))))
