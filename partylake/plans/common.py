"""Shared plumbing for jobs: the stored code table and per-pull dictionaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partylake.operators import codes
from partylake.session import new_work_dir
from partylake.sources.tables import input_state, read_table

_CODE_TABLES: dict[tuple, str] = {}
_DICTIONARIES: dict[tuple, DataFrame] = {}
_PULL_COUNTS: dict[tuple, int] = {}


def _input_key(spark: SparkSession, base_dir: str) -> tuple:
    """Names what was stored from the code dictionary as it is now; a new pull gives a new key."""
    return spark.sparkContext.applicationId, base_dir, input_state(spark, base_dir, "reference_value_sets")


def stored_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The unpivoted code table, written once per state of the input and read back.

    Later jobs join to the stored table, so the wide dictionary rows are
    unpivoted once and the planner sees the real (small) size of the table.
    """
    key = _input_key(spark, base_dir)
    path = _CODE_TABLES.get(key)
    if path is None:
        path = new_work_dir(spark, "code_sets") + "/codes"
        codes.code_sets_extract(read_table(spark, base_dir, "reference_value_sets")) \
            .write.mode("overwrite").parquet(path)
        _CODE_TABLES[key] = path
    return spark.read.parquet(path)


def stored_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per pull with a ``d_<Kind>`` lookup map per code set, written once per session.

    Jobs select only the maps they need from it, so no job re-aggregates the
    code table.
    """
    key = _input_key(spark, base_dir)
    stored = _DICTIONARIES.get(key)
    if stored is None:
        table = stored_codes(spark, base_dir)
        kinds = sorted(r[0] for r in table.select("kind").distinct().collect())
        path = new_work_dir(spark, "code_dictionary") + "/dictionary"
        codes.pull_dictionary(table, kinds).write.mode("overwrite").parquet(path)
        # Written by this session and never changed afterwards, so the read can be reused.
        stored = spark.read.parquet(path)
        _DICTIONARIES[key] = stored
    return stored


def dictionary(spark: SparkSession, base_dir: str, kinds: list[str], pull=None) -> DataFrame:
    """Per-pull lookup maps for ``kinds``, restricted to one pull when given.

    A kind the dictionary lacks gives an empty map, so its lookups fall back
    to ``Unknown``.
    """
    stored = stored_dictionary(spark, base_dir)
    empty = "map<bigint,struct<value:string,attrs:map<string,string>>>"
    cols = [F.col(f"d_{k}") if f"d_{k}" in stored.columns else F.create_map().cast(empty).alias(f"d_{k}")
            for k in kinds]
    table = stored.select("pulled_at", *cols)
    if pull is not None:
        table = table.where(F.col("pulled_at") == F.lit(pull))
    return table


def dictionary_pulls(spark: SparkSession, base_dir: str) -> int:
    """Number of pulls in the stored code table (the row count of the per-pull dictionary)."""
    key = _input_key(spark, base_dir)
    if key not in _PULL_COUNTS:
        _PULL_COUNTS[key] = stored_codes(spark, base_dir).select("pulled_at").distinct().count()
    return _PULL_COUNTS[key]


def with_codes(df: DataFrame, spark: SparkSession, base_dir: str, kinds: list[str], pull=None) -> DataFrame:
    """Attach each row's pull dictionary for ``kinds`` (left equi-join on ``pulled_at``).

    The dictionary has one row per pull; it is broadcast when the stored
    code table proves it has at most ``codes.MAX_BROADCAST_PULLS`` pulls,
    and shuffled otherwise.
    """
    d = dictionary(spark, base_dir, sorted(set(kinds)), pull)
    rows = 1 if pull is not None else dictionary_pulls(spark, base_dir)
    side = F.broadcast(d) if rows <= codes.MAX_BROADCAST_PULLS else d
    return df.join(side, "pulled_at", "left")
