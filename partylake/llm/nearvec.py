"""Links vectors with nearly the same direction and groups what the links connect.

Coarse centres divide the vectors into lists.  Every vector's full form lies in
the list of its nearest centre, and a short code of it (product quantisation of
the residual) in the lists of its ``PROBES`` nearest ones.  Table lookups on the
codes find which vectors may be close at all; only those are fetched in full
and compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partylake.operators.components import components
from partylake.operators.joins import salted_join
from partylake.sources.sinks import stored

#: The centres are fitted on at most so many vectors; every vector is indexed.
SAMPLE = 65_536
#: Lists at most; below that their number is the root of the number of vectors.
LISTS = 4096
#: Lists that hold a vector's code.  Of pairs with cosine 0.95 fewer than 1 in 1000 share none of them.
PROBES = 24
#: Parts of a vector that are coded by a byte each.
PARTS = 16
#: Vectors of a list that one task holds, and rows compared at once.
SHARD, ROWS = 65_536, 1024


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: components that are all finite numbers, and not all 0."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _means(x: np.ndarray, k: int, rounds: int = 6) -> np.ndarray:
    """The centres of ``k`` groups of rows; fewer rows than ``k`` are their own centres."""
    centres = x[:k].copy()
    for _ in range(rounds if len(x) > k else 0):
        at = _nearest(x, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, at, x)
        n = np.bincount(at, minlength=len(centres))
        centres[n > 0] = sums[n > 0] / n[n > 0, None]
    return centres


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    half = (centres * centres).sum(1) / 2
    return np.concatenate([np.argmax(x[i:i + 4096] @ centres.T - half, 1) for i in range(0, max(1, len(x)), 4096)])


def _unit(vectors: pd.Series, width: int) -> np.ndarray:
    """Unit vectors in double precision; shorter ones are padded with 0."""
    m = np.zeros((len(vectors), width))
    for row, v in zip(m, vectors):
        row[:len(v)] = v
    m /= np.abs(m).max(1, keepdims=True)  # so that squares neither overflow nor vanish
    return m / np.sqrt((m * m).sum(1, keepdims=True))


@dataclass
class _Index:
    """Coarse centres and the code books of the residuals."""

    width: int
    centres: np.ndarray
    books: list[np.ndarray]
    reach: float

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, cosine: float) -> _Index:
        centres = _means(sample, lists)
        rest = sample - centres[_nearest(sample, centres)]
        parts = np.array_split(np.arange(sample.shape[1]), min(PARTS, sample.shape[1]))
        return cls(sample.shape[1], centres, [_means(rest[:16_384, p], 256) for p in parts], np.sqrt(max(0, 2 - 2 * cosine)))

    def parts(self, x: np.ndarray) -> list[np.ndarray]:
        return np.array_split(x, len(self.books), axis=1)

    def code(self, frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Adds the lists of each vector (nearest first), its code, and the inner product that a close vector has with it."""
        for frame in frames:
            x = _unit(frame["v"], self.width)
            score = x @ self.centres.T - (self.centres ** 2).sum(1) / 2
            lists = np.argsort(-score, 1, kind="stable")[:, :PROBES].astype("int32")
            found = [_nearest(r, b) for r, b in zip(self.parts(x - self.centres[lists[:, 0]]), self.books)]
            near = self.centres[lists[:, 0]] + np.hstack([b[f] for f, b in zip(found, self.books)])
            error = np.sqrt(((x - near) ** 2).sum(1))
            # |x - near| <= reach + error for all x within reach, as an inner product; a little less for rounding.
            frame["least"] = (1 + (near ** 2).sum(1) - (self.reach + error) ** 2) / 2 - 1e-5
            frame["lists"] = list(lists)
            frame["code"] = [c.tobytes() for c in np.stack(found, 1).astype("uint8")]
            yield frame

    def tables(self, x: np.ndarray) -> list[np.ndarray]:
        """Inner products of the vectors with every centre and every code word."""
        return [(self.centres @ x.T).astype("float32")] + [(b @ p.T).astype("float32") for b, p in zip(self.books, self.parts(x))]


def _runs(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[tuple[tuple, pd.DataFrame]]:
    """Splits sorted rows wherever the keys change."""
    for frame in frames:
        if len(frame):
            new = (frame[keys] != frame[keys].shift()).any(axis=1).to_numpy()
            edges = np.append(np.flatnonzero(new), len(frame))
            for a, b in zip(edges, edges[1:]):
                yield tuple(frame[keys].iloc[a]), frame.iloc[a:b]


def _dealt(homes: DataFrame, entries: DataFrame, sizes: DataFrame) -> DataFrame:
    """Brings the vectors at home in a list together with its entries; a long list is dealt out to several tasks."""
    partitions = homes.sparkSession.conf.get("spark.sql.shuffle.partitions")
    at = homes.join(sizes, "list").withColumn("shard", F.pmod(F.xxhash64("id"), "shards")).withColumn("enters", F.lit(False))
    to = entries.join(sizes, "list").withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)))
    both = at.drop("shards").unionByName(to.drop("shards").withColumn("enters", F.lit(True)), allowMissingColumns=True)
    return both.repartition(int(partitions), "list", "shard").sortWithinPartitions("list", "shard", "enters")


def _possible(index: _Index, coded: DataFrame, sizes: DataFrame) -> DataFrame:
    """``list, id, enters`` of the vectors that may have a close one in the list."""
    homes = coded.select(F.col("lists")[0].alias("list"), "id", "v")
    entries = coded.select(F.explode("lists").alias("list"), "id", F.col("lists")[0].alias("home"), "code", "least")

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, ids, vectors, hit, lists = None, np.zeros(0, "int64"), [], None, 0
        for (lists_, shard, enters), part in _runs(frames, ["list", "shard", "enters"]):
            if group != (lists_, shard):
                if hit is not None:
                    yield pd.DataFrame({"list": lists, "id": ids[hit], "enters": False})
                group, ids, vectors, hit, lists = (lists_, shard), np.zeros(0, "int64"), [], None, lists_
            if not enters:
                ids = np.concatenate([ids, part["id"].to_numpy()])
                vectors.append(_unit(part["v"], index.width).astype("float32"))
                continue
            if not len(ids):
                continue
            if hit is None:
                hit, vectors = np.zeros(len(ids), bool), [np.concatenate(vectors)]
            entry, home, least = part["id"].to_numpy(), part["home"].to_numpy("int64"), part["least"].to_numpy("float32")
            codes = np.frombuffer(b"".join(part["code"]), "uint8").reshape(len(part), -1)
            found = np.zeros(len(part), bool)
            for i in range(0, len(ids), ROWS):
                first, *rest = index.tables(vectors[0][i:i + ROWS])
                score = first[home]
                for table, column in zip(rest, codes.T):
                    score += table[column]
                close = (score >= least[:, None]) & (entry[:, None] != ids[None, i:i + ROWS])
                found |= close.any(1)
                hit[i:i + ROWS] |= close.any(0)
            yield pd.DataFrame({"list": lists_, "id": entry[found], "enters": True})
        if hit is not None:
            yield pd.DataFrame({"list": lists, "id": ids[hit], "enters": False})

    return _dealt(homes, entries, sizes).mapInPandas(search, "list int, id long, enters boolean").distinct()


def _compared(index: _Index, coded: DataFrame, possible: DataFrame, sizes: DataFrame, cosine: float) -> DataFrame:
    """Exact comparison: rows (a, null, n) give a vector n links, rows (a, b, 0) say that links connect a and b.

    A pair is found where one is at home and the other has an entry, so
    perhaps twice; the one with the entry gets its link only if it would not
    get it in its own home.
    """
    full = possible.join(coded.select("id", "v", "copies", "lists"), "id")
    home = F.col("lists")[0]
    homes, entries = full.where("NOT enters").drop("enters"), full.where("enters").withColumn("home", home).drop("enters", "lists")

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, held = None, []
        for (list_, shard, enters), part in _runs(frames, ["list", "shard", "enters"]):
            if group != (list_, shard):
                yield from (block.counts() for block in held)
                group, held = (list_, shard), []
            if not enters:
                held += [_Block(part.iloc[i:i + ROWS], index) for i in range(0, len(part), ROWS)]
            elif held:
                yield from _linked(held, part, index, cosine)
        yield from (block.counts() for block in held)

    return _dealt(homes, entries, sizes).mapInPandas(compare, "a long, b long, n long")


class _Block:
    """Vectors at home, how many links they have, and the smallest ID that each is known to be connected with."""

    def __init__(self, rows: pd.DataFrame, index: _Index):
        self.ids, self.copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
        self.x = _unit(rows["v"], index.width)
        self.reached = np.zeros((len(rows), len(index.centres)), bool)
        for row, lists in zip(self.reached, rows["lists"]):
            row[lists] = True
        self.n, self.least = np.zeros(len(rows), "int64"), self.ids.copy()

    def counts(self) -> pd.DataFrame:
        return pd.DataFrame({"a": self.ids, "b": pd.array([None] * len(self.ids), "Int64"), "n": self.n})


def _linked(blocks: list[_Block], part: pd.DataFrame, index: _Index, cosine: float) -> Iterator[pd.DataFrame]:
    """Compares entries with the vectors at home; of the links only as many are returned as connect the same vectors."""
    ids, copies, x = part["id"].to_numpy(), part["copies"].to_numpy(), _unit(part["v"], index.width)
    n, least, links = np.zeros(len(ids), "int64"), ids.copy(), []
    for block in blocks:
        near = (block.x @ x.T >= cosine) & (block.ids[:, None] != ids[None, :])
        rows, columns = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
        if not len(rows):
            continue
        near = near[np.ix_(rows, columns)]
        block.n[rows] += near @ copies[columns]
        unseen = near & ~block.reached[np.ix_(rows, part["home"].to_numpy("int64")[columns])]
        n[columns] += block.copies[rows] @ unseen
        before, mine, theirs = block.least[rows], block.least[rows], least[columns]
        while True:  # the smallest ID spreads over the links
            new = np.minimum(theirs, np.where(near, mine[:, None], np.iinfo("int64").max).min(0))
            mine, last = np.minimum(mine, np.where(near, new[None, :], np.iinfo("int64").max).min(1)), mine
            if (new == theirs).all() and (mine == last).all():
                break
            theirs = new
        links += [np.stack([before, mine], 1), np.stack([least[columns], theirs], 1)]
        block.least[rows], least[columns] = mine, theirs
    if links:
        pairs = np.unique(np.concatenate(links), axis=0)
        pairs = pairs[pairs[:, 0] != pairs[:, 1]]
        yield pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1], "n": 0})
    yield pd.DataFrame({"a": ids[n > 0], "b": pd.array([None] * int((n > 0).sum()), "Int64"), "n": n[n > 0]})


def near_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """``vec_id, n_links, component_id`` for every ID of ``vectors`` (``vec_id``, ``v``: numbers).

    Two IDs are linked if the cosine of their vectors is ``cosine`` or more;
    ``n_links`` counts the others that are linked with an ID, and
    ``component_id`` is the smallest ID that links lead to.  Vectors that are
    null, empty, 0, or hold null or non-finite numbers are linked with
    nothing; shorter vectors count as padded with 0.  An ID that several rows
    share has the smallest of their usable vectors; rows without an ID are
    left out.  Equal vectors are compared once, as one.
    """
    v = F.when(usable(F.col("v")), F.transform("v", lambda x: x + F.lit(0).cast("float")))  # -0 becomes 0
    rows = stored(vectors.where("vec_id IS NOT NULL").select("vec_id", v.alias("v")).groupBy("vec_id").agg(F.min("v").alias("v"))
                  .withColumn("key1", F.xxhash64("v")).withColumn("key2", F.xxhash64(F.lit(1), "v")), "vectors")
    keys = ["key1", "key2"]
    classes = stored(rows.where("v IS NOT NULL").groupBy(*keys)
                     .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("v").alias("v")), "distinct_vectors")
    n, width = classes.agg(F.count("*"), F.max(F.size("v"))).first()
    if not n:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    sample = classes.select("v").orderBy(F.xxhash64("id")).limit(SAMPLE).toPandas()["v"]
    index = _Index.fit(_unit(sample, width), min(LISTS, int(n ** 0.5) or 1), cosine)
    schema = "id long, copies long, v array<double>, least double, lists array<int>, code binary"
    coded = stored(classes.select("id", "copies", F.col("v").cast("array<double>").alias("v")).mapInPandas(index.code, schema), "coded_vectors")
    sizes = F.broadcast(coded.groupBy(F.col("lists")[0].alias("list"))  # a row for each list
                        .agg(F.ceil(F.count("*") / SHARD).alias("shards")))
    possible = stored(_possible(index, coded, sizes), "possible_vectors")
    found = stored(_compared(index, coded, possible, sizes, cosine), "vector_links")
    links = found.where("b IS NULL").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    groups = components(found.where("b IS NOT NULL").select("a", "b"))
    result = stored(classes.select(*keys, "id", "copies").join(links, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
                    .select(*keys, (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                            F.coalesce("component", "id").alias("component_id")), "vector_groups")
    known = salted_join(rows.where("v IS NOT NULL").select("vec_id", *keys), result, keys).select("vec_id", "n_links", "component_id")
    return known.unionByName(rows.where("v IS NULL").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))
