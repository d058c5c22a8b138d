"""Mixes documents of several sources to target shares of words.

Every source gets a weight; its target is that share of all words, limited to
a number of passes over the source, with the excess shared out again by
weight.  Documents get a hash-random key, and each source is cut at its budget
along the prefix sums of its documents' sizes in key order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partylake.llm import rows

#: Documents of one source that are ordered together; a larger source is split by ranges of the key.
RANGE_ROWS = 10_000


def source_targets(totals: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_passes: int = 3) -> DataFrame:
    """Adds ``target`` (double) to one row per source with ``source`` and ``source_size``.

    Sources are weighted in code-point order (null last), repeating
    ``weights``.  A source is full at ``max_passes`` times its size.  With the
    sources ordered by the level (words per unit of weight) at which they fill
    up, the common level is that of the first source that stays below full.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    by_level = Window.orderBy("fills_at", "source_no")
    everything = Window.partitionBy()
    limit = F.col("source_size") * float(max_passes)
    leveled = (
        totals.withColumn("source_no", place)
        .withColumn("weight", F.get(cycle, F.col("source_no") % len(weights)))
        .withColumn("fills_at", limit / F.col("weight"))
        .withColumn("full_before", F.coalesce(F.sum(limit).over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("weight_left", F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.sum("source_size").over(everything) - F.col("full_before")) / F.col("weight_left"))
    )
    open_at = F.when(F.col("level") <= F.col("fills_at"), F.struct("fills_at", "source_no", "level"))
    common = F.min(open_at).over(everything)["level"]
    return (leveled.withColumn("target", F.least(limit, F.coalesce(F.col("weight") * common, limit)))
            .select("source", "source_no", "source_docs", "source_size", "target"))


def mix(docs: DataFrame, size: Column, source: Column, key: Column, weights: tuple[float, ...] = (1, 2, 3),
        max_passes: int = 3) -> DataFrame:
    """All rows of ``docs`` with ``size``, ``source_size``, ``target`` and ``taken``.

    ``taken`` is the number of words that the mix takes from a row: whole
    passes over its source plus the last, partial pass, which ends inside the
    row at the cut.  ``key`` orders a source and must not depend on the run;
    rows with equal keys are ordered by size, and equal rows share nothing
    but their place.  Null sizes count as 0; a null source is a source.
    Columns of ``docs`` with the names of the results are replaced.
    """
    packed = docs.select(F.struct("*").alias("row"), source.alias("source"), key.alias("key"),
                         F.coalesce(size, F.lit(0)).cast("long").alias("size"))
    totals = packed.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_docs"))
    sources = source_targets(totals, weights, max_passes)
    ranges = F.ceil(F.col("source_docs") / RANGE_ROWS)
    spot = F.floor((F.col("key") / F.lit(2.0 ** 64) + 0.5) * ranges)
    placed = (packed.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
              .withColumn("range", F.least(spot, ranges - 1)))
    before_range = Window.partitionBy("source_no").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("source_no", "range").agg(F.sum("size").alias("range_size"))
               .withColumn("offset", F.coalesce(F.sum("range_size").over(before_range), F.lit(0)))
               .select(F.col("source_no").alias("no"), F.col("range").alias("at"), "offset"))
    in_range = (Window.partitionBy("source_no", "range").orderBy("key", "size")
                .rowsBetween(Window.unboundedPreceding, -1))
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    before = F.coalesce(F.sum("size").over(in_range), F.lit(0))
    cut = (placed.withColumn("before", before)
           .join(offsets, (F.col("source_no") == F.col("no")) & (F.col("range") == F.col("at")))
           .withColumn("passes", passes)
           .withColumn("rest", budget - F.col("passes") * F.col("source_size") - F.col("offset") - F.col("before"))
           .withColumn("taken", F.col("size") * F.col("passes") + F.greatest(F.lit(0), F.least("size", "rest"))))
    results = ("size", "source_size", "target", "taken")
    keep = [F.col("row")[c].alias(c) for c in docs.columns if c not in results]
    return cut.select(*keep, *results)


def mixed_texts(docs: DataFrame, seed: int = 20, **options) -> DataFrame:
    """The documents of the mix, one row per pass, with a ``pass`` number from 1.

    Takes the columns ``doc_id``, ``text`` and ``source``.  A document on the
    cut gives its first words only; one of which nothing is taken is left out.
    """
    key = F.xxhash64(F.lit(seed), F.col("doc_id"), F.xxhash64("text"))
    mixed = mix(docs, F.size(rows.words(F.col("text"))), F.col("source"), key, **options)
    whole = F.floor(F.col("taken") / F.col("size"))
    part = F.col("taken") - whole * F.col("size")
    repeated = (mixed.where("taken > 0")
                .withColumn("part", part)
                .withColumn("pass", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))))
                .withColumn("cut", (F.col("part") > 0) & (F.col("pass") > whole)))
    text = F.when(F.col("cut"), first_words(F.col("text"), F.col("part"))).otherwise(F.col("text"))
    return repeated.withColumn("text", text).select(*[c for c in docs.columns if c != "pass"], "pass")


def first_words(text: Column, n: Column) -> Column:
    """The first ``n`` words of a text, white space between them kept.

    Splitting at most ``n`` times leaves the rest of the text as the last part.
    """
    trimmed = F.btrim(text, F.lit(rows.BLANK_CHARS))
    rest = F.element_at(F.split(trimmed, rows.BLANKS, (n + 1).cast("int")), -1)
    head = F.substring(trimmed, F.lit(1), F.length(trimmed) - F.length(rest))
    return F.rtrim(head, F.lit(rows.BLANK_CHARS))
