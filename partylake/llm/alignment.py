"""Aligns the tokens that two tokenizers make of the same texts.

Tokens of a byte-level tokenizer (A) and of a piece tokenizer (B) are placed
on the bytes of the text.  Where tokens of both end, a group ends; tokens that
share bytes are linked.  All of this works on whole Arrow columns: lists of
tokens are flattened, ends are running sums, common ends a hash join.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partylake.llm.lookup import with_counts
from partylake.sources.sinks import stored

#: Bytes of text that are aligned at once; a longer text is aligned alone.
CHUNK = 1 << 19
BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Where the byte-level tokenizer divides a text before it merges bytes: ends of English short forms, words, numbers, signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

ALIGNED = ("row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "pairs array<long>, times array<long>")
_FIELDS = [("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups_sha256", pa.string()),
           ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64()))]


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte: itself if it is printed, else the next one from U+0100 on."""
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printed]
    return {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """Both tokenizers, with the bytes of every token."""

    def __init__(self, folder: str):
        import sentencepiece
        import tiktoken

        with open(os.path.join(folder, BYTE_LEVEL), encoding="utf-8") as file:
            described = json.load(file)
        special = {token["content"] for token in described["added_tokens"]}  # in a text, these are ordinary text
        vocabulary = {token: i for token, i in described["model"]["vocab"].items() if token not in special}
        alphabet = byte_alphabet()
        of_a = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            of_a[i] = bytes(alphabet[c] for c in token)
        # Token IDs follow the order of merges, so they serve as ranks.
        self.a = tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks={b: i for i, b in enumerate(of_a)}, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECES))
        of_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                for i, p in enumerate(self.b.id_to_piece(list(range(self.b.get_piece_size()))))]
        self.bytes = [pa.array(of_a, pa.binary()), pa.array(of_b, pa.binary())]
        self.top = max(map(len, self.bytes))
        self.numbers = pa.array([f"{i}{end}".encode() for end in ",|;" for i in range(self.top)], pa.binary())

    def tokens(self, texts: list[str]) -> list[pa.ListArray]:
        ids = [self.a.encode_ordinary(" " + t) for t in texts], self.b.encode(texts, num_threads=1)
        return [pa.array(i, pa.list_(pa.int32())) for i in ids]

    def faithful(self, texts: list[str], lists: pa.ListArray, of: pa.Array) -> np.ndarray:
        """Whether the bytes of each text's tokens, joined, are a space and the text."""
        joined = of.take(lists.values)
        data, ends = memoryview(joined.buffers()[2] or b"").cast("B"), np.frombuffer(joined.buffers()[1], "int32")[lists.offsets.to_numpy()]
        return np.array([data[a:b] == b" " + t.encode() for a, b, t in zip(ends, ends[1:], texts)], bool)

    def align(self, texts: list[str | None]) -> pa.Table:
        """A row for each text; texts without tokens have zeros and an empty digest."""
        at = np.array([i for i, t in enumerate(texts) if t], "int64")
        used = [texts[i] for i in at]
        found = None
        if used:
            lists = self.tokens(used)
            whole = self.faithful(used, lists[0], self.bytes[0]) & self.faithful(used, lists[1], self.bytes[1])
            at, lists = at[whole], [tokens.filter(pa.array(whole)) for tokens in lists]
            found = self._aligned(*lists) if len(at) else None
        if found is None:
            at, found = at[:0], pa.schema(_FIELDS).empty_table()
        index = np.full(len(texts), -1)
        index[at] = np.arange(len(at))
        rows = found.take(pa.array(index, mask=index < 0))
        for i, name in enumerate(rows.column_names[:5]):
            rows = rows.set_column(i, name, pc.fill_null(rows[name], "" if name == "groups_sha256" else 0))
        return rows

    def _aligned(self, a: pa.ListArray, b: pa.ListArray) -> pa.Table:
        docs = len(a)
        placed, ends = [], []
        for lists, of in ((a, self.bytes[0]), (b, self.bytes[1])):
            doc = pc.list_parent_indices(lists)
            end = pc.cumulative_sum(pc.binary_length(of).cast(pa.int64()).take(lists.flatten()))
            placed.append(pa.table({"doc": doc, "end": end, "at": pa.array(np.arange(len(end)))}))
            ends.append(end.to_numpy())
        common = placed[0].join(placed[1], ["doc", "end"], join_type="inner", right_suffix="_b", use_threads=False)
        # Both tokens of a common end come later in a later group, so each column can be sorted alone.
        last_a, last_b = np.sort(common["at"].to_numpy()), np.sort(common["at_b"].to_numpy())
        of_doc = [t["doc"].to_numpy() for t in placed]
        ids = [x.flatten().to_numpy().astype("int64") for x in (a, b)]
        rest = np.ones(len(ids[1]), bool)
        rest[last_b] = False
        # Every end of A or B closes one stretch of bytes that a pair of tokens shares.
        link_a = np.concatenate([np.arange(len(ids[0])), np.searchsorted(ends[0], ends[1][rest])])
        link_b = np.concatenate([np.searchsorted(ends[1], ends[0]), np.flatnonzero(rest)])
        links = pa.table({"doc": of_doc[0][link_a], "pair": ids[0][link_a] << 32 | ids[1][link_b]})
        pairs = links.group_by(["doc", "pair"], use_threads=False).aggregate([([], "count_all")]).sort_by("doc")
        offsets = pa.array(np.searchsorted(pairs["doc"].to_numpy(), np.arange(docs + 1)), pa.int32())
        listed = [pa.ListArray.from_arrays(offsets, pairs[c].combine_chunks()) for c in ("pair", "count_all")]
        count = lambda x: np.bincount(x, minlength=docs)
        n_a, n_b, n_groups = count(of_doc[0]), count(of_doc[1]), count(of_doc[0][last_a])
        digests = self._digests(ids, last_a, last_b, np.cumsum(n_a + n_b))
        columns = [n_a, n_b, n_groups, n_a + n_b - n_groups, digests, *listed]
        return pa.table(dict(zip((name for name, _ in _FIELDS), columns)), pa.schema(_FIELDS))

    def _digests(self, ids: list[np.ndarray], last_a: np.ndarray, last_b: np.ndarray, ends: np.ndarray) -> list[str]:
        """SHA-256 of the groups of each text, written as ``a1,a2|b1;a3|b2,b3``."""
        written = np.empty(len(ids[0]) + len(ids[1]), "int64")
        for tokens, last, other, end in ((ids[0], last_a, np.append(0, last_b[:-1] + 1), 1), (ids[1], last_b, last_a + 1, 2)):
            sign = tokens.copy()
            sign[last] += end * self.top
            written[np.arange(len(tokens)) + np.repeat(other, np.diff(last, prepend=-1))] = sign
        text = self.numbers.take(pa.array(written))
        data, places = memoryview(text.buffers()[2]), np.frombuffer(text.buffers()[1], "int32")[np.append(0, ends)]
        return [hashlib.sha256(data[x:y - 1]).hexdigest() for x, y in zip(places, places[1:])]


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype="int64")
    start = 0
    while start < len(batch):
        done = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, done + CHUNK, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def _aligned_docs(docs: DataFrame, folder: str | None) -> DataFrame:
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = None
        for batch in batches:
            aligner = aligner or Aligner(folder or os.environ["TOKENIZER_DIR"])
            for part in _slices(batch):
                rows = aligner.align(part["text"].to_pylist())
                yield from pa.table([part["row"], part["doc_id"], *rows.columns], ["row", "doc_id", *rows.column_names]).combine_chunks().to_batches()

    return docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text").mapInArrow(align, ALIGNED)


def _pair_counts(aligned: DataFrame) -> DataFrame:
    """In how many texts each pair of tokens is linked, and whether no other pair of its A token is in more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.table({"pair": batch["pairs"].flatten()}).group_by("pair", use_threads=False).aggregate([([], "count_all")])
            yield from found.rename_columns(["pair", "n"]).combine_chunks().to_batches()

    counts = stored(aligned.select("pairs").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")), "pair_counts")
    a = F.shiftright("pair", 32)
    highest = F.broadcast(counts.groupBy(a.alias("a")).agg(F.max("n").alias("highest")))  # a row for each token of A
    return counts.join(highest, a == F.col("a")).select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))


def align_tokens(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """A row for every row of ``docs`` (``doc_id``, ``text``) on how the two tokenizers' tokens of it meet.

    ``n_a, n_b``: its tokens; ``n_groups``: the shortest stretches that both
    divide into whole tokens; ``n_links``: pairs of tokens that share bytes;
    ``n_best``: those links whose pair is linked in as many texts of the
    corpus as any pair with that A token; ``count_sum``: the sum of these
    numbers of texts over the links; ``groups_sha256``: a digest of the
    groups' token IDs.

    ``folder`` holds the tokenizers' files, by default that which the
    environment names in TOKENIZER_DIR.  Null and empty texts, and texts that
    a tokenizer does not give back byte by byte, have no tokens: all numbers
    are 0 and the digest is empty.  Repeated rows each count as a text.
    """
    aligned = stored(_aligned_docs(docs, folder), "aligned_tokens")
    counts = stored(_pair_counts(aligned), "token_pairs")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    links = aligned.select("row", F.inline(F.arrays_zip("pairs", "times")).alias("pair", "times"))
    sums = (with_counts(links, counts, ["pair"], "n", total).groupBy("row")
            .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum")))
    return (aligned.drop("pairs", "times").join(sums, "row", "left").fillna(0, ["n_best", "count_sum"])
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))
