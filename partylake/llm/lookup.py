"""Joining rows with a table of counts whose frequent keys would be hot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_counts(rows: DataFrame, counts: DataFrame, on: list[str], weight: str, total: int, most: int = 100_000) -> DataFrame:
    """``rows`` joined with ``counts`` on ``on``; rows without a match are left out.

    ``weight`` is the column of ``counts`` that says how often its key occurs,
    and ``total`` at least the sum of that column.  So at most ``most`` keys
    have a ``most``-th of the total: these are broadcast, and no other key has
    many rows to shuffle.
    """
    frequent = F.col(weight).cast("decimal(38,0)") * most >= total
    heavy = F.broadcast(counts.where(frequent))
    rest = rows.join(heavy.select(*on), on, "left_anti").join(counts.where(~frequent), on)
    return rows.join(heavy, on).unionByName(rest)
