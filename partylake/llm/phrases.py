"""Mines collocations: phrases of two and three words that occur together more often than their parts suggest.

All suffixes of the texts, cut off after three words, form a tree per
language.  It is partitioned by prefixes: a word is a prefix of its own
unless it is so frequent that its suffixes would not fit the memory of a
task; then it is extended by the words that follow.  Each chunk of text gives
a partial subtree for every prefix, and the subtrees of a prefix are merged
in one task.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partylake.llm.lookup import with_counts
from partylake.sources.sinks import stored

#: Bytes of text from which one set of partial subtrees is built.
CHUNK = 4 << 20
#: Suffixes that a prefix may have before it is extended: a task's memory holds the leaves of so many.
BUDGET = 8_000_000
#: Prefixes are also extended if they have so large a part of all suffixes, to spread the work.
PARTS = 1000

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_WORD, _BLANK, _END = 0, 1, 2
_KINDS = np.zeros(256, "uint8")
_KINDS[list(b" \t")] = _BLANK
_KINDS[list(b".,;:!?\n\v\f\r")] = _END


def _split(texts: list[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of the texts, and for every word in order its number among them and its piece."""
    data = np.frombuffer(b"\n" + b"\n".join(texts).translate(_LOWER) + b"\n", "uint8")
    kinds = _KINDS[data]
    inside = kinds == _WORD
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    coded = words.dictionary_encode()
    return coded.dictionary.cast(pa.binary()), coded.indices.to_numpy().astype("int64"), np.cumsum(kinds == _END)[starts]


def _by_chunk(docs: DataFrame, build: Callable[[str, list[bytes]], pa.RecordBatch], schema: str) -> DataFrame:
    """Applies ``build`` to the texts of each language, about ``CHUNK`` bytes at a time."""

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = defaultdict(list), 0
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                held[lang].append(text.as_buffer().to_pybytes())
                size += len(held[lang][-1])
                if size >= CHUNK:
                    yield from (build(*item) for item in held.items())
                    held, size = defaultdict(list), 0
        yield from (build(*item) for item in held.items())

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text IS NOT NULL")
    return texts.mapInArrow(chunks, schema)


def _word_counts(lang: str, texts: list[bytes]) -> pa.RecordBatch:
    words, ids, _ = _split(texts)
    counts = np.bincount(ids, minlength=len(words))
    return pa.record_batch([pa.repeat(lang, len(words)), words.cast(pa.string()), pa.array(counts)], ["lang", "word", "n"])


def _picked(words: pa.Array, *parts: tuple[np.ndarray, np.ndarray]) -> pa.Array:
    """Joins the words of the given numbers, each only where it is wanted."""
    taken = [words.take(pa.array(ids, mask=~wanted)) for ids, wanted in parts]
    return pc.binary_join_element_wise(*taken, b"", null_handling="replace")


def _subtrees(frequent: dict[str, list[str]]) -> Callable[[str, list[bytes]], pa.RecordBatch]:
    """Partial subtrees: a prefix and its nodes, one a line: the words that follow the prefix, a tab and the count."""

    def build(lang: str, texts: list[bytes]) -> pa.RecordBatch:
        words, ids, piece = _split(texts)
        size = len(words) + 1
        two = piece[:-1] == piece[1:]
        pairs, pair_of, n_pairs = np.unique((ids[:-1] * size + ids[1:])[two], return_inverse=True, return_counts=True)
        number = np.zeros(len(two), "int64")
        number[two] = pair_of
        leaves, n_leaves = np.unique((number[:-1] * size + ids[2:] + 1)[piece[:-2] == piece[2:]], return_counts=True)
        nodes = np.concatenate([np.arange(len(pairs)) * size, leaves])  # a pair, then its leaves
        order = np.argsort(nodes, kind="stable")
        nodes, counts = nodes[order], np.concatenate([n_pairs, n_leaves])[order]
        pair, third = nodes // size, nodes % size - 1
        first, second = pairs[pair] // size, pairs[pair] % size
        heavy = pc.is_in(words, pa.array([w.encode() for w in frequent.get(lang, [])], pa.binary())).to_numpy(zero_copy_only=False)
        # A pair of words is no more frequent than either of them, so only two frequent ones need a third.
        depth = 1 + heavy[first] + (heavy[first] & heavy[second])
        new = np.ones(len(nodes), bool)
        new[1:] = (first[1:] != first[:-1]) | ((depth[1:] > 1) & (pair[1:] != pair[:-1])) | (depth[1:] > 2)
        starts = np.flatnonzero(new)
        spaced = pc.binary_join_element_wise(b"", words, b" ")
        following = _picked(spaced, (second, depth == 1), (third, (depth < 3) & (third >= 0)))
        lines = pc.binary_join_element_wise(following, pa.array(counts).cast(pa.string()).cast(pa.binary()), b"\t")
        lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(nodes)), pa.int32()), lines)
        prefix = _picked(spaced, *((part[starts], wanted[starts]) for part, wanted in
                                   [(first, depth > 0), (second, depth > 1), (third, (depth > 2) & (third >= 0))]))
        return pa.record_batch([pa.repeat(lang, len(starts)), prefix.cast(pa.string()), pc.binary_join(lists, b"\n").cast(pa.string())],
                               ["lang", "prefix", "nodes"])

    return build


def _cut(k: int, l: str, r: str) -> Column:
    """The score of ``a`` occurrences if the parts have ``l`` and ``r``, in whole numbers of up to 38 digits."""
    a, l_, r_ = (f"CAST({c} AS decimal(15,0))" for c in ("a", l, r))
    score = F.expr(f"CAST(1000000 AS decimal(7,0)) * {a} * {a} div ({l_} * {r_})")
    return F.struct(score.alias("score"), F.lit(k).alias("k"), F.col(l).alias("l"), F.col(r).alias("r")).alias("cut")


def _scored(phrases: DataFrame, words: DataFrame, total: int) -> DataFrame:
    """``lang, w, a`` (language, words, count) with the ``cut`` of the lowest score."""

    def part(rows: DataFrame, counts: DataFrame, name: str) -> DataFrame:
        counts = counts.select("lang", F.col(counts.columns[1]).alias(name), F.col(counts.columns[2]).alias(f"n_{name}"))
        return with_counts(rows, counts, ["lang", name], f"n_{name}", total)

    pairs = phrases.where(F.size("w") == 2).select("lang", "w", "a")
    ends = phrases.withColumn("first", F.col("w")[0]).withColumn("last", F.element_at("w", -1))
    ends = stored(part(part(ends, words, "first"), words, "last"), "phrase_ends")
    three = ends.where(F.size("w") == 3).withColumn("head", F.slice("w", 1, 2)).withColumn("tail", F.slice("w", 2, 2))
    three = part(part(three, pairs, "head"), pairs, "tail")
    return (ends.where(F.size("w") == 2).select("lang", "w", "a", _cut(1, "n_first", "n_last"))
            .unionByName(three.select("lang", "w", "a", F.least(_cut(1, "n_first", "n_tail"), _cut(2, "n_head", "n_last")).alias("cut"))))


def _whole(scored: DataFrame, percent: int) -> DataFrame:
    """Leaves out the pairs that mostly occur inside one phrase of three words."""
    inside = (scored.where(F.size("w") == 3)
              .select("lang", F.explode(F.array(F.slice("w", 1, 2), F.slice("w", 2, 2))).alias("w"), F.col("a").alias("longer"))
              .groupBy("lang", "w").agg(F.max("longer").alias("longer")))
    return scored.join(inside, ["lang", "w"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < percent * F.col("a")))


def collocations(docs: DataFrame, least: int = 10, percent: int = 50, top: int = 2000) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language.

    ``docs`` has ``text`` and ``lang``.  Letters A-Z are lower-cased; stops,
    commas, colons, semicolons, exclamation and question marks and line ends
    end a piece, spaces and tabs a word, and a phrase lies within a piece.
    ``a`` is how often the phrase occurs (``least`` times or more), ``l`` and
    ``r`` how often the two parts do that it is cut into, and ``n`` the number
    of words of the language; the score is floor(1000000 * a * a / (l * r))
    for the cut where that is lowest.  A phrase is left out if a longer one
    around it has at least ``percent`` of its occurrences.  Ties go to the
    more frequent phrase, then to the first in byte order.

    Null and empty texts have no words; texts without a language count as
    ``und``; repeated rows count as often as they occur.  Without any phrase
    the result is empty.
    """
    words = stored(_by_chunk(docs, _word_counts, "lang string, word string, n long")
                   .groupBy("lang", "word").agg(F.sum("n").alias("f")), "words")
    sizes = stored(words.groupBy("lang").agg(F.sum("f").alias("n")), "language_sizes")
    total = sizes.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    frequent = defaultdict(list)
    for lang, word in words.where(F.col("f") > min(BUDGET, total // PARTS)).select("lang", "word").toLocalIterator():
        frequent[lang].append(word)  # at most PARTS or total / BUDGET words
    groups = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-2 * total // BUDGET))
    node = F.split("node", "\t")
    merged = (_by_chunk(docs, _subtrees(dict(frequent)), "lang string, prefix string, nodes string")
              .repartition(groups, "lang", "prefix")
              .select("lang", "prefix", F.explode(F.split("nodes", "\n")).alias("node"))
              .select("lang", "prefix", node[0].alias("following"), node[1].cast("long").alias("n"))
              .groupBy("lang", "prefix", "following").agg(F.sum("n").alias("a")).where(F.col("a") >= least))
    phrases = stored(merged.select("lang", F.split(F.ltrim(F.concat("prefix", "following")), " ").alias("w"), "a"), "phrases")
    scored = stored(_scored(phrases, words.where(F.col("f") >= least), total), "scored_phrases")
    found = (_whole(scored, percent).join(F.broadcast(sizes), "lang")
             .select("lang", F.array_join("w", " ").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score"))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # The best of every part first, so that no task sorts all phrases of a language.
    parts = found.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(groups)))
    best = parts.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
