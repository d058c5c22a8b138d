"""Screening customers against the names on the sanctions list.

Names are compared as sets of trigrams.  Every share of the customers meets
every block of the list in a task of its own, which counts the trigrams that a
name shares with all names of the block at once.  Only likely matches leave the
task, so pairs that share a few trigrams take neither memory nor disk.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partylake.plans.silver import silver_alias_refresh
from partylake.sources.sinks import stored
from partylake.sources.tables import read_table

# Executors need not have this package installed: they get the functions of this module with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Keeps rounding errors of shares from pushing a whole number over the next.
SLACK = 1e-9
#: Listed names that one task holds, and those counted at once, whose counts fit a core's cache.
BLOCK, STRIP = 1 << 17, 1 << 15
#: Names that a task compares with its block, at least.
SHARE = 1 << 15
#: Matches that a task gathers before it hands them on.
MATCHES = 1 << 18


def trigrams(name: Column) -> Column:
    """The distinct runs of three characters of all words in their order, each word between two spaces."""
    words = F.filter(F.split(F.lower(name), r"[^\p{L}\p{Nd}]+"), lambda w: F.length(w) > 0)
    runs = F.transform(words, lambda w: F.transform(F.sequence(F.lit(1), F.length(w)),
                                                    lambda i: F.substring(F.concat(F.lit(" "), w, F.lit(" ")), i, F.lit(3))))
    return F.array_distinct(F.flatten(runs))


def _gram_codes(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Each text's number of trigrams, and the trigrams of all texts as one number each."""
    points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(np.int64).reshape(-1, 3)
    return texts.str.len().to_numpy(np.int64) // 3, points[:, 0] << 42 | points[:, 1] << 21 | points[:, 2]


class _Strip:
    """Some listed names, and for each trigram the names that have it."""

    def __init__(self, listed: pd.DataFrame, threshold: float):
        self.listed, self.threshold = listed, threshold
        self.sizes, codes = _gram_codes(listed["grams"])
        owners = np.repeat(np.arange(len(listed)), self.sizes)
        self.codes, gram, counts = np.unique(codes, return_inverse=True, return_counts=True)
        self.owners = np.split(owners[np.argsort(gram, kind="stable")], np.cumsum(counts)[:-1])
        self.count = np.uint8 if self.sizes.max() < 255 else np.uint32
        # Adding a whole row is faster than adding at many places; rows of rare trigrams would only fill memory.
        self.rows = {}
        for g in np.flatnonzero(counts * 64 > len(listed)):
            self.rows[g] = np.zeros(len(listed), self.count)
            self.rows[g][self.owners[g]] = 1
        self.needed = {}

    def least_shared(self, size: int) -> np.ndarray:
        """How many trigrams each listed name must share with a name that has ``size``; one more than it has if it can't."""
        if size not in self.needed:
            least = np.ceil((self.sizes + size) * self.threshold / (1 + self.threshold) - SLACK)
            self.needed[size] = np.clip(least, 1, self.sizes + 1).astype(self.count)
        return self.needed[size]

    def matches(self, names: pd.DataFrame) -> Iterator[pd.DataFrame]:
        """The listed names similar to each of ``names``; names that begin alike, one after the other, share counts."""
        sizes, codes = _gram_codes(names["grams"])
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        grams = np.where(self.codes[at] == codes, at, -1).tolist()
        sums, before, end = [np.zeros(len(self.listed), self.count)], [], 0
        found, waiting = [], 0
        for i, size in enumerate(sizes.tolist()):
            own = [g for g in grams[end:end + size] if g >= 0]
            end += size
            same = next((k for k, (a, b) in enumerate(zip(own, before)) if a != b), min(len(own), len(before)))
            for k in range(same, len(own)):
                if k + 1 == len(sums):
                    sums.append(np.empty_like(sums[0]))
                row = self.rows.get(own[k])
                if row is None:
                    np.copyto(sums[k + 1], sums[k])
                    sums[k + 1][self.owners[own[k]]] += 1
                else:
                    np.add(sums[k], row, out=sums[k + 1])
            before, shared = own, sums[len(own)]
            hits = np.flatnonzero(shared >= self.least_shared(size))
            if len(hits):
                both = shared[hits].astype(np.int64)
                found.append((np.full(len(hits), i), hits, both / (size + self.sizes[hits] - both)))
                waiting += len(hits)
            if found and (waiting >= MATCHES or i + 1 == len(sizes)):
                yield self._table(names, found)
                found, waiting = [], 0
        if found:
            yield self._table(names, found)

    def _table(self, names: pd.DataFrame, found: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
        name, hit, similarity = (np.concatenate(x) for x in zip(*found))
        listed = self.listed.iloc[hit]
        table = pd.DataFrame({"set_id": names["set_id"].to_numpy()[name], "profile_id": listed["profile_id"].to_numpy(),
                              "listed_name": listed["listed_name"].to_numpy(), "similarity": similarity})
        return table[similarity >= self.threshold]


def _compare(threshold: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Takes a block of listed names, then the names to compare with them."""
        block, strips = [], None
        for batch in batches:
            is_listed = batch["set_id"].isna()
            if is_listed.any():
                block.append(batch[is_listed])
            names = batch[~is_listed]
            if len(names) and block:
                if strips is None:
                    listed = pd.concat(block, ignore_index=True)
                    strips = [_Strip(listed[i:i + STRIP], threshold) for i in range(0, len(listed), STRIP)]
                for strip in strips:
                    yield from strip.matches(names)

    return compare


def similar_names(names: DataFrame, listed: DataFrame, threshold: float) -> DataFrame:
    """``set_id, profile_id, listed_name, similarity`` of all ``names`` (set_id, grams) and ``listed``
    (profile_id, listed_name, grams) that share enough of their trigrams.

    A long list meets larger shares of the names, so that it is copied less often.
    """
    n, m = names.count(), listed.count()
    shares, blocks = 1 + n // max(SHARE, m // 4), 1 + m // BLOCK
    share = F.pmod(F.xxhash64("set_id"), F.lit(shares))
    block = F.pmod(F.xxhash64("profile_id", "listed_name"), F.lit(blocks))
    left = names.select("set_id", "grams", share.alias("share"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    # As text: beside missing values pandas would turn whole numbers into floating-point ones.
    right = listed.select(F.col("profile_id").cast("string"), "listed_name", "grams", block.alias("block"),
                          F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"))
    met = right.unionByName(left, allowMissingColumns=True).withColumn("task", (F.col("share") * blocks + F.col("block")).cast("int"))
    return (met.repartitionById(shares * blocks, "task").sortWithinPartitions(F.col("set_id").isNotNull(), "grams")
            .select("set_id", "profile_id", "listed_name", "grams")
            .mapInPandas(_compare(threshold), "set_id binary, profile_id string, listed_name string, similarity double")
            .withColumn("profile_id", F.col("profile_id").cast("long")))


def _with_grams(names: DataFrame, name: str) -> DataFrame:
    """``names`` with their trigrams, joined to one text; names without words drop out."""
    return names.withColumn("grams", F.array_join(trigrams(F.col(name)), "")).where("grams != ''")


def screen(customers: DataFrame, listed: DataFrame, threshold: float = 0.4) -> DataFrame:
    """Likely matches of ``customers`` (customer_id, name) among ``listed`` (profile_id, listed_name).

    One row per customer and profile with the highest similarity and a name
    that reaches it.  Customers with equal sets of trigrams are compared once.
    """
    set_id = F.unhex(F.md5(F.array_join(F.array_sort(trigrams(F.col("name"))), ""))).alias("set_id")
    customers = stored(_with_grams(customers, "name").select("customer_id", set_id, "grams"), "customer_names")
    names = stored(customers.select("set_id", "grams").dropDuplicates(["set_id"]), "distinct_names")
    matches = similar_names(names, stored(_with_grams(listed, "listed_name"), "listed_names"), threshold)
    return (customers.select("customer_id", "set_id").join(matches, "set_id")
            .groupBy("customer_id", "profile_id").agg(F.max(F.struct("similarity", "listed_name")).alias("best"))
            .select("customer_id", "profile_id", "best.*"))


def customer_name_screening(spark: SparkSession, base_dir: str, threshold: float = 0.4) -> DataFrame:
    """Every customer's name compared with all names of the latest pull, of persons and entities alike."""
    parts = F.map_values(F.map_filter("names", lambda kind, _: ~kind.isin("Script", "ScriptStatus")))
    listed = (silver_alias_refresh(spark, base_dir).select("profile_id", F.explode("documented_names").alias("names"))
              .select("profile_id", F.array_join(parts, " ").alias("listed_name")).distinct())
    return screen(read_table(spark, base_dir, "customer_profiles").select("customer_id", "name"), listed, threshold)
