"""Aliases whose names changed from one pull to the next."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partylake.plans.history import load_stamps
from partylake.plans.silver import pull_aliases

SAME_ALIAS = ["profile_id", "identity_id", "alias_type_value", "is_primary"]


def renamed_aliases(aliases: DataFrame, pulls: int) -> DataFrame:
    """Pairs of an alias that ended and one that began in pull ``at``, alike in all but their names.

    ``aliases`` holds ``SAME_ALIAS``, ``documented_names`` and ``pull``, the
    number of its pull (0 to ``pulls`` - 1).  The order of map keys does not
    matter.  Grouping by alias leaves one row per alias with its pulls.
    """
    names_key = F.to_json(F.transform("documented_names", lambda names: F.array_sort(F.map_entries(names))))
    spans = (aliases.groupBy(*SAME_ALIAS, names_key.alias("names_key"))
             .agg(F.first("documented_names").alias("names"), F.collect_set("pull").alias("in_pulls")))
    begun = F.filter("in_pulls", lambda p: (p > 0) & ~F.array_contains("in_pulls", p - 1))
    ended = F.filter(F.transform("in_pulls", lambda p: p + 1), lambda p: (p < pulls) & ~F.array_contains("in_pulls", p))
    new, old = (spans.select(*SAME_ALIAS, "names", F.explode(at).alias("at")).alias(side) for at, side in ((begun, "new"), (ended, "old")))
    alike = reduce(lambda a, b: a & b, [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in ["at", *SAME_ALIAS]])
    return old.join(new, alike).select("new.at", *[f"new.{c}" for c in SAME_ALIAS],
                                       F.col("old.names").alias("old_names"), F.col("new.names").alias("new_names"))


def alias_name_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per pull, the aliases renamed since the pull before, with their old and new names side by side."""
    stamps = load_stamps(spark, base_dir)
    aliases = pull_aliases(spark, base_dir, all_pulls=True)
    number = F.array_position(F.array(*[F.lit(s["pulled_at"]) for s in stamps]).cast("array<timestamp>"), F.col("pulled_at")) - 1
    pairs = renamed_aliases(aliases.select(*SAME_ALIAS, "documented_names", number.cast("int").alias("pull")), len(stamps))
    stamp = F.get(F.array(*[F.lit(s["stamp"]) for s in stamps]).cast("array<string>"), F.col("at"))
    return pairs.select(stamp.alias("extraction_timestamp"), *SAME_ALIAS, "old_names", "new_names")
