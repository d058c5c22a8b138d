"""Reading the input tables and selecting pulls of the feed."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Column sets whose equality makes two feed rows copies of one another
# (a pull that was partly loaded twice repeats rows exactly).
FEED_COPY_KEYS = {
    "party_pulls": ["_FixedRef", "pulled_at"],
    "feed_locations": ["_ID", "pulled_at"],
    "sanctions_entries": ["_ID", "pulled_at"],
    "profile_relationships": ["_ID", "pulled_at"],
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def input_state(spark: SparkSession, base_dir: str, *names: str) -> tuple:
    """Length and time of change of the tables' files; it differs once a table gets new rows."""
    jvm, found = spark._jvm, []
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(table_path(base_dir, name))
        files = path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)
        found += [(f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in files]
    return tuple(sorted(found))


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def distinct_feed_rows(df: DataFrame, table: str) -> DataFrame:
    """Drop the exact repeats a double load leaves in a feed table.

    Tables with a declared copy key are de-duplicated on that key (cheaper than
    comparing whole nested rows); the others are compared in full, so two
    distinct rows sharing an ``_ID`` both stay.
    """
    keys = FEED_COPY_KEYS.get(table)
    if keys:
        return df.dropDuplicates(keys)
    return df.distinct()


def latest_pull(df: DataFrame) -> _dt.datetime | None:
    """The newest ``pulled_at`` of a feed table (one scalar to the driver)."""
    return df.agg(F.max("pulled_at")).first()[0]


def resolve_pull(df: DataFrame, pull=None):
    """The requested pull, or the latest one when none is given."""
    return latest_pull(df) if pull is None else pull


def only_pull(df: DataFrame, pull) -> DataFrame:
    """Rows of one pull; a literal filter that reaches the Parquet scan."""
    if pull is None:
        return df.where(F.lit(False))
    return df.where(F.col("pulled_at") == F.lit(pull))


def slim_profiles(fields: list[str]) -> Column:
    """``Profile`` reduced to some of its fields, so only those are read from Parquet.

    Field extraction from the array (rather than a lambda) is what lets the
    nested-schema pruning reach the scan.
    """
    return F.arrays_zip(*[F.col(f"Profile.{f}").alias(f) for f in fields]).alias("Profile")


def read_feed(spark: SparkSession, base_dir: str, table: str, pull=None, all_pulls: bool = False,
              after=None, project: list | None = None) -> DataFrame:
    """Distinct rows of a feed table.

    One pull (default: the latest), every pull (``all_pulls``), or every pull
    newer than ``after``; the pull filter reaches the Parquet scan.  For
    tables de-duplicated on a copy key, ``project`` (columns or expressions,
    keys included) is applied before the de-duplication: copies are
    identical, so this is equivalent and lets the scan read only what is
    needed.
    """
    df = read_table(spark, base_dir, table)
    if project is not None and table in FEED_COPY_KEYS:
        df = df.select(*project)
    if after is not None:
        df = df.where(F.col("pulled_at") > F.lit(after))
    elif not all_pulls:
        df = only_pull(df, resolve_pull(df, pull))
    return distinct_feed_rows(df, table)


def input_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path`` (a file-system summary, no data read)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength())


def partitions_for(spark: SparkSession, path: str, bytes_per_partition: int = 256 << 20) -> int:
    """How many output files a rewrite of ``path`` needs for files of about ``bytes_per_partition``."""
    return max(1, -(-input_bytes(spark, path) // bytes_per_partition))


def tasks_for(df: DataFrame, rows_per_task: int) -> int:
    """How many tasks ``df`` needs so that each holds about ``rows_per_task`` rows; well compressed files say little of that."""
    return max(1, -(-df.count() // rows_per_task))
