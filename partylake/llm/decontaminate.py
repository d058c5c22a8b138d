"""Finds documents that hold passages of benchmark items, a few changed words tolerated.

Spaced seeds hash the words at fixed offsets and ignore those between, so that
a changed word spoils only some of the hashes around it.  Documents and items
that share a hash are laid over each other there and compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partylake.llm import rows
from partylake.sources.sinks import stored

#: Word offsets of each seed.  The first finds any 13 words of which two are changed.
SEEDS = ((0, 1, 3, 6, 7), (0, 1, 2, 3, 4))
#: For items of fewer than ``SHORT`` words: one stays whole with one of 5 to 9 words changed, or two of 10 to 12.
SHORT, SHORT_SEEDS = 13, ((0, 1, 2), (0, 1, 3))
#: Up to so many seed hashes of the benchmark (about 100 MB) go to every executor; more are shuffled.
BROADCAST_SEEDS = 2_000_000


def _seed_hashes(hashes: Column) -> Column:
    """An array with, for every position, the word hashes that the seeds need from there on."""
    span = max(max(s) for s in SEEDS + SHORT_SEEDS) + 1
    return F.arrays_zip(*[F.slice(hashes, F.lit(i + 1), F.greatest(F.size(hashes) - i, F.lit(0))).alias(f"w{i}")
                          for i in range(span)])


def _seeded(texts: DataFrame, offsets: tuple[tuple[int, ...], ...], *keep: str) -> DataFrame:
    """One row per seed and position of ``words``: ``keep``, ``pos`` and ``seed`` (a hash)."""
    hashes = F.transform("words", lambda w: F.xxhash64(w))
    at = texts.select(*keep, F.posexplode(_seed_hashes(hashes)).alias("pos", "near"))
    seeds = [F.when(F.col(f"near.w{s[-1]}").isNotNull(), F.xxhash64(F.lit(str(s)), *[F.col(f"near.w{i}") for i in s]))
             for s in offsets]
    return at.select(*keep, "pos", F.explode(F.array(*seeds)).alias("seed")).where("seed IS NOT NULL")


def leaked_items(docs: DataFrame, benchmark: DataFrame, window: int = 13, share: float = 0.8) -> DataFrame:
    """``key`` and ``item_ids`` (sorted) of the documents that hold benchmark passages.

    A document holds an item if, laid over each other without gaps, they agree
    in at least ``share`` of ``window`` consecutive words (of all words for a
    shorter item); case of A-Z is ignored.  Items of fewer than five words and
    null or empty texts match nothing.  ``key`` is the document's ``row_key``.
    """
    items = (benchmark.select("item_id", rows.words(rows.ascii_lower(F.col("text"))).alias("words"))
             .where(F.size("words") >= 5).groupBy("words").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
             .select(F.xxhash64("words").alias("item"), "item_ids", "words"))
    items = stored(items, "benchmark_items")
    sized = items.withColumn("n_words", F.size("words"))
    short = sized.where(F.col("n_words") < SHORT)
    seeds = stored(_seeded(sized.where(F.col("n_words") >= SHORT), SEEDS, "item", "n_words")
                   .union(_seeded(short, SHORT_SEEDS, "item", "n_words")).withColumnRenamed("pos", "item_pos"), "benchmark_seeds")
    offsets = SEEDS if short.isEmpty() else SEEDS + SHORT_SEEDS
    few = seeds.count() <= BROADCAST_SEEDS
    words = rows.words(rows.ascii_lower(F.col("text")))
    key = rows.row_key(F.col("doc_id"), F.col("text")).alias("key")
    hits = (_seeded(docs.select(key, words.alias("words")), offsets, "key").join(F.broadcast(seeds) if few else seeds, "seed")
            .select("key", F.struct("item", "n_words", (F.col("pos") - F.col("item_pos")).alias("shift")).alias("hit"))
            .groupBy("key").agg(F.collect_set("hit").alias("hits")))
    # Only the words under each item travel on, not the whole text.
    under = F.transform("hits", lambda h: F.struct(
        h["item"].alias("item"), h["shift"].alias("shift"),
        F.slice("words", F.greatest(h["shift"], F.lit(0)) + 1, h["n_words"] + F.least(h["shift"], F.lit(0))).alias("under")))
    laid = (docs.select(key, "text").join(hits, "key").withColumn("words", words)
            .select("key", F.explode(under).alias("hit")).select("key", "hit.*")
            .join(items.withColumnRenamed("words", "item_words"), "item"))
    beside = F.slice("item_words", 1 - F.least("shift", F.lit(0)), F.size("under"))
    need = F.least(F.lit(window), F.size("item_words"))
    starts = F.when(F.size("same") >= F.col("need"), F.sequence(F.lit(1), F.size("same") - F.col("need") + 1))
    agreed = F.exists(starts, lambda i: F.size(F.filter(F.slice("same", i, F.col("need")), lambda x: x)) >= F.col("need") * share)
    return (laid.withColumn("same", F.zip_with("under", beside, lambda a, b: a == b)).withColumn("need", need)
            .where(agreed).groupBy("key").agg(F.collect_set("item_ids").alias("sets"))
            .select("key", F.array_sort(F.array_distinct(F.flatten("sets"))).alias("item_ids")))


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` with ``item_ids``, the benchmark items that each document holds (empty if clean).

    Rows that repeat an ID and its text are treated alike; an existing column
    ``item_ids`` is replaced.
    """
    found = leaked_items(docs, benchmark, **options)
    packed = docs.select(F.struct("*").alias("row"), rows.row_key(F.col("doc_id"), F.col("text")).alias("key"))
    kind = found.schema["item_ids"].dataType
    return packed.join(found, "key", "left").select(
        *[F.col("row")[c].alias(c) for c in docs.columns if c != "item_ids"],
        F.coalesce("item_ids", F.array().cast(kind)).alias("item_ids"))
