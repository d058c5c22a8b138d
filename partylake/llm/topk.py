"""Exact top-k search by inner product over integer vectors.

Vectors are processed by descending length.  Partial sums over the leading
directions of the data (from the eigenvectors of its second moments) plus the
Cauchy-Schwarz bound of the remainder rule out most vectors; the rest get
their exact integer scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in one block of candidates, and in one block of queries.
BLOCK, QUERIES = 2048, 2048
#: Whole numbers from here on are not exact in double precision.
EXACT = 2.0 ** 53
#: The candidates are dealt out to shards of about so many bytes, each held by one task at a time.
SHARD_BYTES = 64 * 1024 * 1024
#: Shards at least, so that small tables are searched in parallel too.
SHARDS = 24


def integer_vector(vector: Column, scale: float = 1024.0) -> Column:
    """floor(scale * x) of each component; null if the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return out


def _blocks(width: int, size: int):
    """Packs the rows of a partition into blocks: IDs, vectors, greatest length."""

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), size):
                part = frame.iloc[at:at + size]
                m = _matrix(part["v"], width)
                yield pd.DataFrame({"ids": [part["vec_id"].to_numpy("int64").tobytes()], "vectors": [m.tobytes()],
                                    "longest": [float(np.sqrt((m * m).sum(1)).max())]})

    return pack


def _rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """Directions of the data by descending energy, from its summed width x width second moments."""

    def moments(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for frame in frames:
            m = _matrix(frame["v"], width)
            total += m.T @ m
        yield pd.DataFrame({"cell": np.arange(width * width), "value": total.ravel()})

    cells = vectors.select("v").mapInPandas(moments, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    total = np.zeros(width * width)
    for cell, value in cells.collect():  # width x width numbers, whatever the number of rows
        total[cell] = value
    return np.linalg.eigh(total.reshape(width, width))[1][:, ::-1]


class _Best:
    """The k best of each query so far: score descending, then ID."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, rotation: np.ndarray, lead: int, k: int):
        self.ids, self.queries, self.k, self.lead, self.rotation = ids, queries, k, lead, rotation
        turned = queries @ rotation
        self.head, self.rest = turned[:, :lead], np.sqrt((turned[:, lead:] ** 2).sum(1))
        self.length = np.sqrt((queries * queries).sum(1))
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), np.iinfo("int64").max)

    def add(self, ids: np.ndarray, vectors: np.ndarray, longest: float) -> None:
        least = self.scores[:, -1]
        slack = 1 + 1e-9 * self.length * longest  # rounding of the rotated sums
        rows = np.flatnonzero(self.length * longest + slack >= least)
        if not len(rows):
            return
        turned = vectors @ self.rotation
        bound = self.head[rows] @ turned[:, :self.lead].T
        bound += np.outer(self.rest[rows], np.sqrt((turned[:, self.lead:] ** 2).sum(1)))
        possible = bound + slack[rows, None] >= least[rows, None]
        rows, columns = rows[possible.any(1)], np.flatnonzero(possible.any(0))
        if not len(rows):
            return
        columns = columns[np.argsort(ids[columns], kind="stable")]
        ids = ids[columns]
        scores = self.queries[rows] @ vectors[columns].T  # exact while no sum can leave the whole numbers below 2**53
        scores[self.ids[rows][:, None] == ids[None, :]] = -np.inf
        large = np.outer(self.length[rows], np.sqrt((vectors[columns] ** 2).sum(1))) >= EXACT
        for row, column in zip(*np.nonzero(large & np.isfinite(scores))):
            score = sum(int(x) * int(y) for x, y in zip(self.queries[rows[row]], vectors[columns[column]]))
            if score >= EXACT:
                raise OverflowError(f"the inner product of {self.ids[rows[row]]} and {ids[column]} is {score}, above 2**53")
            scores[row, column] = score
        hit = scores.max(1) >= self.scores[rows, -1]
        rows, scores = rows[hit], scores[hit]
        top = np.argsort(-scores, axis=1, kind="stable")[:, : self.k]
        all_scores = np.hstack([self.scores[rows], np.take_along_axis(scores, top, 1)])
        all_ids = np.hstack([self.found[rows], ids[top]])
        order = np.lexsort((all_ids, -all_scores), axis=-1)[:, : self.k]
        self.scores[rows] = np.take_along_axis(all_scores, order, 1)
        self.found[rows] = np.take_along_axis(all_ids, order, 1)

    def frame(self) -> pd.DataFrame:
        real = np.isfinite(self.scores)
        return pd.DataFrame({"query_id": np.repeat(self.ids, self.k)[real.ravel()], "vec_id": self.found[real],
                             "score": self.scores[real].astype("int64")})


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, lead: int = 16) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` highest inner products for each query.

    Both frames hold ``vec_id`` (long) and ``v`` (whole numbers).  Rows
    without a vector take no part; shorter vectors count as padded with 0.
    Ties go to the smaller ID; a query never finds its own ID.  A query ID
    that is repeated counts once, with its smallest vector.  A score of 2**53
    or more raises an error, as it could not be exact.

    Every candidate goes to one shard and every block of queries to all of
    them, so what is shuffled grows with the candidates and with the queries
    times the number of shards.
    """
    vectors = vectors.where("v IS NOT NULL AND vec_id IS NOT NULL").select("vec_id", "v")
    queries = queries.where("v IS NOT NULL AND vec_id IS NOT NULL").groupBy("vec_id").agg(F.min("v").alias("v"))
    sizes = vectors.unionByName(queries).agg(F.max(F.size("v")), F.count("*")).first()
    width = sizes[0] or 1
    shards = max(SHARDS, -(-sizes[1] * width * 8 // SHARD_BYTES))
    lead = min(lead, width)
    rotation = _rotation(vectors, width)
    packed = "ids binary, vectors binary, longest double"
    length = F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    base = (vectors.repartitionByRange(shards, length.desc(), "vec_id").sortWithinPartitions(length.desc())
            .mapInPandas(_blocks(width, BLOCK), packed)
            .select(F.pmod(F.xxhash64("ids"), F.lit(shards)).alias("shard"), F.lit(False).alias("asks"), "*"))
    asked = (queries.mapInPandas(_blocks(width, QUERIES), packed)
             .select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"), F.lit(True).alias("asks"), "*"))
    dealt = base.unionByName(asked).repartition(shards, "shard").sortWithinPartitions("shard", "asks", F.desc("longest"))

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, held = None, []
        for frame in frames:
            for row in frame.itertuples():
                if row.shard != shard:
                    shard, held = row.shard, []
                ids = np.frombuffer(row.ids, "int64")
                block = np.frombuffer(row.vectors).reshape(len(ids), width)
                if not row.asks:
                    held.append((ids, block, row.longest))
                    continue
                best = _Best(ids, block, rotation, lead, k)
                for candidates in held:  # longest first
                    best.add(*candidates)
                yield best.frame()

    found = dealt.mapInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
