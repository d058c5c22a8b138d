"""Filter operators over nested records (all native, pushed to the scan where possible)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose column equals a value (a literal comparison Parquet can push down)."""
    return df.where(F.col(column) == F.lit(value))


def filter_present(df: DataFrame, column: str) -> DataFrame:
    """Rows whose (possibly nested) column is not null."""
    return df.where(F.col(column).isNotNull())


def filter_any_element(df: DataFrame, array: str, pred: Callable[[Column], Column]) -> DataFrame:
    """Rows holding at least one array element that satisfies ``pred``."""
    return df.where(F.exists(F.col(array), pred))


def filter_element_count(df: DataFrame, array: str, pred: Callable[[Column], Column], n: int) -> DataFrame:
    """Rows holding more than ``n`` array elements that satisfy ``pred``."""
    return df.where(F.size(F.filter(F.coalesce(F.col(array), F.array()), pred)) > n)


def filter_nested_exists(df: DataFrame, outer: str, inner: str, pred: Callable[[Column], Column]) -> DataFrame:
    """Rows with any element of ``outer`` whose ``inner`` array has an element satisfying ``pred``."""
    return df.where(F.exists(F.col(outer), lambda o: F.exists(F.coalesce(o.getField(inner), F.array()), pred)))


def flatten_and_filter(df: DataFrame, keep: list[str], path: list[str], pred: Callable[[Column], Column]) -> DataFrame:
    """Explode a chain of nested arrays (``path``), keep matching leaves and expand their fields."""
    current = df.select(*keep, F.explode(path[0]).alias("_n0"))
    for i, name in enumerate(path[1:], start=1):
        current = current.select(*keep, F.explode(F.col(f"_n{i - 1}").getField(name)).alias(f"_n{i}"))
    leaf = f"_n{len(path) - 1}"
    return current.where(pred(F.col(leaf))).select(*keep, f"{leaf}.*")


def restricted_view(df: DataFrame, allowed: list[str], view: str) -> DataFrame:
    """Register a view exposing only the allowed columns and return it."""
    df.select(*allowed).createOrReplaceTempView(view)
    return df.sparkSession.table(view)
