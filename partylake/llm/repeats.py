"""Removes every stretch of text that occurred before, down to single bytes.

A suffix array over the whole corpus would sort one suffix per byte.  Here the
smallest hash among the short strings inside a window names the window, so
equal windows have equal names, and runs of neighbouring windows share one.
Only suffixes whose name occurs again are sorted: sampled splitters partition
them by range, each range is sorted by itself, and the windows at the borders
of ranges are compared once more.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partylake.sources.sinks import stored

#: Bytes of text that are kept and hashed together.
BLOCK = 1 << 20
#: Length of the short strings whose smallest hash names a window.
GRAM = 24

_BYTES = np.random.default_rng(77).integers(1, 2**63, 256, dtype="uint64")
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 2**64)


def _mix(x: np.ndarray) -> np.ndarray:
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        x = (x ^ (x >> np.uint64(33))) * np.uint64(factor)
    return x ^ (x >> np.uint64(33))


def _powers(n: int, base: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n, base, "uint64")]))


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each position on."""
    if len(data) < length:
        return np.zeros(0, "uint64")
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTES[data] * _powers(len(data) - 1, _STEP))])
    n = len(data) - length + 1
    return _mix((sums[length:] - sums[:n]) * _powers(len(data) - 1, _BACK)[:n])


def _slide(op: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """``op`` (minimum or maximum) over every ``width`` neighbours."""
    if len(x) < width:
        return x[:0]
    wide = 1
    while wide * 2 <= width:
        x = op(x[:-wide], x[wide:])
        wide *= 2
    return op(x[: len(x) - (width - wide)], x[width - wide:]) if width > wide else x


def repeated_names(data: np.ndarray, length: int) -> np.ndarray:
    """Names that belong to more than one place in the data."""
    grams = string_hashes(data, min(GRAM, length))
    width = length - min(GRAM, length) + 1
    beside = np.zeros(width - 1, "uint64")
    names = _slide(np.minimum, grams, width)
    if not len(names):
        return names
    chosen = grams[_slide(np.maximum, np.concatenate([beside, names, beside]), width) == grams]
    found, times = np.unique(chosen, return_counts=True)
    return found[times > 1]


def window_runs(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Name, start and number of the windows in each run of equally named windows inside one document."""
    names = _slide(np.minimum, string_hashes(data, min(GRAM, length)), length - min(GRAM, length) + 1)
    starts = np.concatenate([[0], ends[:-1]]).astype("int64")
    inside = np.zeros(len(data) + 1, "int64")
    full = ends - starts >= length
    np.add.at(inside, starts[full], 1)
    np.add.at(inside, ends[full] - length + 1, -1)
    inside = np.cumsum(inside)[: len(names)] > 0
    fresh = np.ones(len(names), bool)
    fresh[1:] = (names[1:] != names[:-1]) | ~inside[:-1]
    fresh[starts[full]] = True
    first = np.flatnonzero(fresh & inside)
    stops = np.flatnonzero(np.concatenate([(fresh | ~inside)[1:], [True]]) & inside) + 1 if len(names) else first
    return names[first], first, stops - first


def _text_blocks(docs: DataFrame) -> DataFrame:
    """The documents in compressed blocks: ``block`` (a random number), IDs, ends of the texts, texts."""

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rng = np.random.default_rng()
        ids: list[int] = []
        texts: list[bytes] = []
        held = 0

        def block() -> pd.DataFrame:
            ends = np.cumsum([len(t) for t in texts], dtype="int64")
            return pd.DataFrame({"block": [int(rng.integers(2**63))], "ids": [np.array(ids, "int64").tobytes()],
                                 "ends": [ends.tobytes()], "texts": [zlib.compress(b"".join(texts), 6)]})

        for frame in frames:
            for doc_id, text in zip(frame["doc_id"].tolist(), frame["text"]):
                ids.append(doc_id)
                texts.append((text or "").encode())
                held += len(texts[-1])
                if held >= BLOCK:
                    yield block()
                    ids, texts, held = [], [], 0
        if ids:
            yield block()

    return docs.select("doc_id", "text").where("doc_id IS NOT NULL").mapInPandas(pack, "block long, ids binary, ends binary, texts binary")


def _unpack(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (np.frombuffer(row.ids, "int64"), np.frombuffer(row.ends, "int64"), np.frombuffer(zlib.decompress(row.texts), "uint8"))


def _repeated_names(blocks: DataFrame, length: int) -> DataFrame:
    """For each block the names of windows that other blocks have too."""

    def names(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                _, ends, data = _unpack(row)
                yield pd.DataFrame({"block": row.block, "name": np.unique(window_runs(data, ends, length)[0]).view("int64")})

    blocks_with = F.count("*").over(Window.partitionBy("name"))
    return (blocks.mapInPandas(names, "block long, name long").withColumn("blocks", blocks_with).where("blocks > 1")
            .groupBy("block").agg(F.collect_list("name").alias("names")))


def _suffixes(blocks: DataFrame, length: int) -> DataFrame:
    """The text under each run of windows whose name occurs again, with its place."""

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                ids, ends, data = _unpack(row)
                names, first, count = window_runs(data, ends, length)
                known = repeated_names(data, length)
                if row.names is not None:
                    known = np.concatenate([known, np.asarray(row.names).view("uint64")])
                again = np.isin(names, known)
                names, first, count = names[again], first[again], count[again]
                doc = np.searchsorted(ends, first, side="right")
                raw = data.tobytes()
                yield pd.DataFrame({
                    "name": names.view("int64"), "doc_id": ids[doc], "pos": first - np.concatenate([[0], ends])[doc], "block": row.block,
                    "at": first, "text": [raw[a:a + n + length - 1] for a, n in zip(first.tolist(), count.tolist())]})

    return blocks.mapInPandas(cut, "name long, doc_id long, pos long, block long, at long, text binary")


COVERED = "block long, at long, stop long, hash long, doc_id long, pos long"


def _seen_before(length: int):
    """Goes through sorted suffixes and returns the stretches whose windows occurred before in this range.

    The windows of the first and the last name of a range that did not occur
    before in it come too, with their ``hash``, to be compared across borders.
    """

    def border(frame: pd.DataFrame, run: np.ndarray, offset: np.ndarray, hashes: np.ndarray, pick: np.ndarray) -> pd.DataFrame:
        rows = frame.iloc[run[pick]]
        at = rows["at"].to_numpy() + offset[pick]
        return pd.DataFrame({"block": rows["block"].to_numpy(), "at": at, "stop": at + length, "hash": hashes[pick].view("int64"),
                             "doc_id": rows["doc_id"].to_numpy(), "pos": rows["pos"].to_numpy() + offset[pick]})

    def go(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        opening, last, seen = None, None, np.zeros(0, "uint64")
        waiting: list[pd.DataFrame] = []
        for frame in frames:
            if not len(frame):
                continue
            names = frame["name"].to_numpy()
            data = np.frombuffer(b"".join(frame["text"]), "uint8")
            sizes = frame["text"].map(len).to_numpy()
            count = sizes - length + 1
            run = np.repeat(np.arange(len(frame)), count)
            offset = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
            hashes = string_hashes(data, length)[np.repeat(np.cumsum(sizes) - sizes, count) + offset]
            hashes = _mix(hashes + names.view("uint64")[run])
            _, first = np.unique(hashes, return_index=True)
            old = np.ones(len(run), bool)
            old[first] = False
            if last == names[0]:
                old |= np.isin(hashes, seen)
            else:
                yield from waiting if opening != last else []
                waiting, seen = [], np.zeros(0, "uint64")
            opening = names[0] if opening is None else opening
            new, of = ~old, names[run]
            if opening == names[0]:
                yield border(frame, run, offset, hashes, new & (of == opening))
            if names[-1] != last:
                waiting, seen = [], np.zeros(0, "uint64")
            last = names[-1]
            ending = new & (of == last)
            seen = np.concatenate([seen, hashes[ending]])
            if last != opening:
                waiting.append(border(frame, run, offset, hashes, ending))
            edge = np.diff(np.concatenate([[0], old.astype("int8"), [0]]))
            joint = np.flatnonzero((offset == 0) & old)
            begin = np.union1d(np.flatnonzero(edge == 1), joint)
            stop = np.union1d(np.flatnonzero(edge == -1), joint[(joint > 0) & old[joint - 1]])
            rows = frame.iloc[run[begin]]
            start = rows["at"].to_numpy() + offset[begin]
            yield pd.DataFrame({"block": rows["block"].to_numpy(), "at": start, "stop": start + (stop - begin) + length - 1,
                                "hash": pd.array([None] * len(begin), "Int64"), "doc_id": rows["doc_id"].to_numpy(), "pos": 0})
        yield from waiting

    return go


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``removed`` (spans of start and end) and ``kept`` (the bytes left) of each document.

    A byte goes if a string of ``length`` bytes around it also starts earlier:
    in a document with a smaller ID, or further ahead in the same one.  Texts
    are UTF-8 bytes, null is empty, and strings never cross documents.  Rows
    that share an ID are equally early; rows without an ID are left out.
    """
    blocks = stored(_text_blocks(docs), "text_blocks")
    named = blocks.join(_repeated_names(blocks, length), "block", "left")
    order = ["name", "doc_id", "pos"]
    found = stored(_suffixes(named, length).repartitionByRange(*order).sortWithinPartitions(*order)
                   .mapInPandas(_seen_before(length), COVERED), "covered")
    borders = found.where("hash IS NOT NULL")
    first = borders.groupBy("hash").agg(F.min(F.struct("doc_id", "pos")).alias("first"), F.count("*").alias("n")).where("n > 1")
    late = borders.join(first, "hash").where(F.struct("doc_id", "pos") > F.col("first"))
    spans = (found.where("hash IS NULL").select("block", "at", "stop").union(late.select("block", "at", "stop"))
             .groupBy("block").agg(F.collect_list("at").alias("from"), F.collect_list("stop").alias("to")))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                ids, ends, data = _unpack(row)
                depth = np.zeros(len(data) + 1, "int64")
                if row.begin is not None:
                    np.add.at(depth, np.asarray(row.begin), 1)
                    np.add.at(depth, np.asarray(row.to), -1)
                gone = np.cumsum(depth)[:-1] > 0
                out = []
                for doc_id, start, end in zip(ids.tolist(), [0, *ends[:-1].tolist()], ends.tolist()):
                    own = gone[start:end]
                    edges = np.flatnonzero(np.diff(np.concatenate([[0], own.astype("int8"), [0]])))
                    out.append((doc_id, end - start, edges.reshape(-1, 2).tolist(), data[start:end][~own].tobytes()))
                yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "removed", "kept"])

    return (blocks.join(spans.withColumnRenamed("from", "begin"), "block", "left")
            .mapInPandas(cut, "doc_id long, n_bytes long, removed array<array<long>>, kept binary"))
