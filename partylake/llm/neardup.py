"""Groups documents whose sets of word shingles are nearly equal.

MinHash samples of every set are hashed in bands, which bring similar
documents together, and folded into an odd sketch, a bitmap of parities.  The
set bits of the XOR of two sketches bound the number of samples that differ.
A second sketch folds the whole set and bounds the number of shingles that
differ, which is sharp for short texts.  Together they rule out most wrong
candidates; the rest are compared on full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partylake.operators.components import components
from partylake.sources.sinks import stored

#: Two sets with similarity 0.8 share none of the bands in 5 of 100 million cases, with 0.85 in 6 of 100 billion.
BANDS, PER_BAND = 32, 4
SAMPLES = BANDS * PER_BAND
#: Bits of an odd sketch.
BITS = 512
#: Text that is hashed at once.
CHUNK = 1 << 20

_RNG = np.random.default_rng(2024)
_BYTES, _PLACES = (_RNG.integers(1, 2**63, n, dtype="uint64") | np.uint64(1) for n in (256, 64))
_FACTORS, _SHIFTS = (_RNG.integers(1, 2**32, SAMPLES, dtype="uint32") | np.uint32(1) for _ in range(2))
_STEP = 0x9E3779B97F4A7C15
SIGNATURE = "doc_id long, n long, set1 long, set2 long, bands array<long>, sketch array<long>, parity array<long>"


def _mix(x: np.ndarray) -> np.ndarray:
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        x = (x ^ (x >> np.uint64(33))) * np.uint64(factor)
    return x ^ (x >> np.uint64(33))


def _powers(n: int, base: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n, base, "uint64")]))


def shingle_sets(texts: list[str | None], size: int) -> Iterator[np.ndarray]:
    """The sorted distinct 64-bit hashes of each text's runs of ``size`` words (A-Z lower-cased).

    A shorter text is one shingle; one without words has none.  Texts are
    hashed in chunks: prefix sums over the bytes give the hash of any word.
    """
    chunk: list[bytes] = []
    held = 0
    for text in texts:
        chunk.append((text or "").encode().lower())
        held += len(chunk[-1]) + 1
        if held >= CHUNK:
            yield from _chunk_sets(chunk, size)
            chunk, held = [], 0
    yield from _chunk_sets(chunk, size)


def _chunk_sets(chunk: list[bytes], size: int) -> Iterator[np.ndarray]:
    if not chunk:
        return
    data = np.frombuffer(b" " + b" ".join(chunk) + b" ", "uint8")
    word = (data != 32) & ((data < 9) | (data > 13))
    edges = np.flatnonzero(word[1:] != word[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    sums = np.cumsum(_BYTES[data] * _powers(len(data) - 1, _STEP))
    hashes = _mix((sums[ends - 1] - sums[starts - 1]) * _powers(len(data) - 1, pow(_STEP, -1, 2**64))[starts])
    runs = max(0, len(hashes) - size + 1)
    joined = sum((hashes[i:i + runs] * _PLACES[i] for i in range(size)), np.zeros(runs, "uint64"))
    joined = _mix(joined + np.uint64(size))
    bounds = np.searchsorted(starts, np.cumsum([1] + [len(t) + 1 for t in chunk]))
    for first, last in zip(bounds, bounds[1:]):
        n = last - first
        if 0 < n < size:
            yield _mix((hashes[first:last] * _PLACES[:n]).sum(keepdims=True) + np.uint64(n))
        else:
            yield np.unique(joined[first:max(first, last - size + 1)])


def _samples(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of each of the random orders of a set."""
    x = (hashes >> np.uint64(32)).astype("uint32")
    least = [(_FACTORS[:, None] * x[None, at:at + 4096] + _SHIFTS[:, None]).min(1) for at in range(0, len(x), 4096)]
    return reduce(np.minimum, least)


def _parity(places: np.ndarray) -> np.ndarray:
    """A bitmap of the places that occur an odd number of times."""
    return np.packbits((np.bincount(places.astype("int64"), minlength=BITS) & 1).astype("uint8")).view("int64")


def signature_digest(hashes: np.ndarray) -> int:
    """A digest of a set that does not depend on order."""
    return int(_mix(hashes).sum(dtype="uint64").astype("int64"))


def signature(hashes: np.ndarray) -> tuple:
    """Size, digest, bands and odd sketch of a set."""
    if not len(hashes):
        return 0, 0, 0, None, None, None
    samples = _samples(hashes).astype("uint64")
    bands = _mix((samples.reshape(BANDS, PER_BAND) * _PLACES[:PER_BAND]).sum(1) + np.arange(BANDS, dtype="uint64"))
    places = _mix(samples * np.uint64(SAMPLES) + np.arange(SAMPLES, dtype="uint64")) % np.uint64(BITS)
    second = int(np.bitwise_xor.reduce(_mix(hashes + np.uint64(1))).astype("int64"))
    return len(hashes), signature_digest(hashes), second, bands.astype("int64"), _parity(places), _parity(hashes % np.uint64(BITS))


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """The signature of every document's set of shingles."""

    def sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [signature(s) for s in shingle_sets(list(frame["text"]), size)]
            out = pd.DataFrame(found, columns=["n", "set1", "set2", "bands", "sketch", "parity"])
            out.insert(0, "doc_id", frame["doc_id"].to_numpy())
            yield out

    return docs.select("doc_id", "text").where("doc_id IS NOT NULL").mapInPandas(sign, SIGNATURE)


def most_differing(threshold: float, miss: float = 1e-9) -> int:
    """How many samples of two sets with this similarity differ at most, but for a chance of ``miss``."""
    tail, d = 0.0, SAMPLES
    while tail + (p := comb(SAMPLES, d) * (1 - threshold) ** d * threshold ** (SAMPLES - d)) < miss:
        tail, d = tail + p, d - 1
    return d


def _xor_bits(a: Column, b: Column) -> Column:
    return reduce(lambda x, y: x + y, [F.bit_count(F.get(a, i).bitwiseXOR(F.get(b, i))) for i in range(BITS // 64)])


def _may_reach(a: Column, b: Column, percent: int) -> Column:
    """Whether two sets (structs of n and parity) can be similar, from how many shingles differ at least."""
    return _xor_bits(a["parity"], b["parity"]) * (100 + percent) <= (a["n"] + b["n"]) * (100 - percent)


class _Links:
    """Confirms candidate pairs of representatives on their full sets."""

    def __init__(self, sets: DataFrame, percent: int):
        self.sets, self.percent = sets, percent
        self.most = 2 * most_differing(percent / 100)

    def confirmed(self, pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) with 100 * common >= percent * united shingles."""
        percent = self.percent
        x, y = (self.sets.select(F.col("rep").alias(r), F.struct("n", "parity", "sketch").alias(f"of_{r}")) for r in "ab")
        a, b = F.col("of_a"), F.col("of_b")
        near = (pairs.join(x, "a").join(y, "b").where(_may_reach(a, b, percent))
                .where(_xor_bits(a["sketch"], b["sketch"]) <= self.most).select("a", "b"))
        x, y = (self.sets.select(F.col("rep").alias(r), F.col("shingles").alias(f"set_{r}")) for r in "ab")

        def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                same = np.zeros(len(frame), bool)
                for i, (a, b) in enumerate(zip(frame["set_a"], frame["set_b"])):
                    a, b = np.frombuffer(a, "uint64"), np.frombuffer(b, "uint64")
                    common = len(a) + len(b) - len(np.unique(np.concatenate([a, b])))
                    same[i] = 100 * common >= percent * (len(a) + len(b) - common)
                yield frame.loc[same, ["a", "b"]]

        return near.join(x, "a").join(y, "b").mapInPandas(compare, "a long, b long")


def _settled(members: DataFrame, links: _Links) -> tuple[DataFrame, DataFrame]:
    """Compares the members (band, rep, members) of every bucket with its pivots: links, and the sets that may have others.

    The pivot is the set that meets most others in all of its buckets: of
    many copies of one text, that nearest to the text.  Buckets where several
    components are left get another pivot, from a component that had none,
    for as long as that links more than a few sets.
    """
    central = members.groupBy("rep").agg(F.sum("members").alias("met"))
    placed = stored(members.join(central, "rep").select("band", "rep", F.struct("met", F.xxhash64("rep"), "rep").alias("rank"),
                                                        F.col("rep").alias("component"), F.lit(False).alias("tried")), "placed")
    classes = placed.select(F.col("rep").alias("a"), F.col("rep").alias("b")).limit(0)
    while True:
        parts = placed.groupBy("band", "component").agg(F.max("tried").alias("tried"), F.max("rank").alias("best"))
        untried = F.when(~F.col("tried"), F.struct("best", "component"))
        pivots = parts.groupBy("band").agg(F.count("*").alias("parts"), F.max(untried).alias("pivot")).where("parts > 1")
        mixed = stored(placed.join(pivots, "band"), "mixed_buckets")
        pivot = F.col("pivot.best.rep")
        pairs = stored(mixed.where("component != pivot.component")
                       .select(F.greatest("rep", pivot).alias("a"), F.least("rep", pivot).alias("b")).distinct(), "pairs")
        found = stored(links.confirmed(pairs), "links")
        classes = components(classes.union(found)).toDF("a", "b")
        placed = stored(mixed.join(classes, F.col("rep") == F.col("a"), "left").select(
            "band", "rep", "rank", F.coalesce("b", "rep").alias("component"),
            (F.col("tried") | F.coalesce(F.col("rep") == pivot, F.lit(False))).alias("tried")), "placed")
        if found.count() * 20 <= pairs.count():
            left = (placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("members"))
                    .where("low < high AND members > 2"))  # two members have been compared
            return classes, stored(placed.join(left.select("band"), "band").select("rep", "component").distinct(), "unsettled")


def _rest(unsettled: DataFrame, percent: int) -> DataFrame:
    """All pairs in different components that may reach the similarity, from ``rep, set1, component, n, parity, shingles``.

    Two similar sets share a shingle among the first few of each, whatever
    common order the shingles have; with rare ones first, few others share
    them.  Pairs inside the most frequent component of a shingle are never
    made.
    """
    as_longs = F.pandas_udf(_unpack, "array<long>")
    each = stored(unsettled.select("rep", "set1", "component", "n", F.explode(as_longs("shingles")).alias("shingle")), "shingles")
    shared = each.groupBy("shingle").agg(F.count("*").alias("df")).where("df > 1")
    # Shingles that one document alone has come first; they link nothing and only push the others back.
    in_order = (each.join(shared, "shingle").groupBy("rep", "set1", "component", "n")
                .agg(F.sort_array(F.collect_list(F.struct("df", "shingle"))).alias("common"))
                .withColumn("alone", F.col("n") - F.size("common"))
                .select("rep", "set1", "component", "n", "alone", F.posexplode("common").alias("i", "at"))
                .select("rep", "set1", "component", "n", "at.shingle", (F.col("n") - F.col("alone") - F.col("i")).alias("left")))
    needed = F.ceil(F.col("n") * percent / 100)
    parity = unsettled.select("rep", "set1", F.struct("n", "parity").alias("of"))
    first = stored(in_order.where(F.col("left") >= needed).join(parity, ["rep", "set1"]), "first_shingles")
    main = (first.groupBy("shingle", "component").agg(F.count("*").alias("docs"))
            .groupBy("shingle").agg(F.max_by("component", "docs").alias("main")))
    x = first.join(main, "shingle").where("component != main").drop("main").alias("x")
    y = first.alias("y")
    common = F.least("x.left", "y.left")
    return (x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component"))
                   & (common * (100 + percent) >= (F.col("x.n") + F.col("y.n")) * percent)
                   & _may_reach(F.col("x.of"), F.col("y.of"), percent))
            .select(F.greatest("x.rep", "y.rep").alias("a"), F.least("x.rep", "y.rep").alias("b")).distinct())


def _unpack(sets: pd.Series) -> pd.Series:
    return sets.map(lambda s: np.frombuffer(s, "int64"))


def _full_sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """``shingles`` (packed hashes) for the rows of ``wanted`` (rep, set1, ...)."""

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sets = list(shingle_sets(list(frame["text"]), size))
            yield pd.DataFrame({"id": frame["doc_id"], "of": [signature_digest(s) for s in sets], "shingles": [s.tobytes() for s in sets]})

    ids = wanted.select(F.col("rep").alias("doc_id")).distinct()
    packed = docs.select("doc_id", "text").join(ids, "doc_id").mapInPandas(pack, "id long, of long, shingles binary")
    return packed.join(wanted, (F.col("id") == F.col("rep")) & (F.col("of") == F.col("set1"))).drop("id", "of")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (doc_id, text) with an ID.

    Documents are linked if 100 * common >= percent * united shingles of
    ``size`` words; a component is named by its smallest ID.  Texts without
    words are linked with nothing.  Rows that share an ID count as versions of
    one document and are in one component; rows without an ID are left out.

    Equal sets are one node.  In each bucket of a band the members are compared
    with a few of them; where a bucket still holds several components, its
    members are searched for the remaining links by their rarest shingles.
    """
    signed = stored(signatures(docs, size), "signatures")
    sets = stored(signed.where("n > 0").groupBy("set1", "set2", "n")
                  .agg(F.min("doc_id").alias("rep"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch"),
                       F.first("parity").alias("parity")), "sets")
    in_bands = sets.select("rep", F.explode("bands").alias("band"))
    sizes = in_bands.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    members = stored(in_bands.join(sizes, "band"), "members")
    wanted = sets.drop("set2", "bands").join(members.select("rep").distinct(), "rep", "left_semi")
    links = _Links(stored(_full_sets(docs, wanted, size), "full_sets"), percent)
    classes, unsettled = _settled(members, links)
    if not unsettled.isEmpty():
        rest = _rest(links.sets.join(unsettled, "rep").dropDuplicates(["rep", "set1"]), percent)
        classes = components(classes.union(links.confirmed(rest)))
    classes = classes.toDF("node", "component")
    by_set = (sets.select("set1", "set2", "n", "rep").join(classes, F.col("rep") == F.col("node"), "left")
              .select("set1", "set2", "n", F.coalesce("component", "rep").alias("component")))
    return signed.join(by_set, ["set1", "set2", "n"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))
