"""Aggregation operators: exact money sums and tag counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"


def money(c: Column) -> Column:
    """A two-decimal amount as an exact decimal."""
    return c.cast(MONEY)


def money_sum(c: Column) -> Column:
    """Exact sum of non-null amounts; null when every amount is null."""
    return F.sum(money(c)).cast(MONEY)


def top_tag_per_row(tags: Column) -> Column:
    """Most frequent element of an array (``struct<tag_count, top_tag>``); ties go to the greatest tag."""
    present = F.filter(tags, lambda t: t.isNotNull())
    distinct = F.array_distinct(present)
    counted = F.transform(distinct, lambda t: F.struct(
        F.size(F.filter(present, lambda x: x == t)).cast("bigint").alias("tag_count"), t.alias("top_tag")))
    return F.array_max(counted)
