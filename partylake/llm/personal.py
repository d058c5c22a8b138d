"""Finds personal data: e-mail addresses, IP addresses, card numbers and phone numbers.

Patterns find the well-formed cases.  A character tagger (a bidirectional LSTM
with a linear-chain CRF) is trained on those, on phone numbers written without
their country code and on card numbers side by side, and adds what the patterns
miss.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: What may stand before the @ of an e-mail address.
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
PATTERNS = {
    "email": re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),  # from the @ on; ``_matches`` adds what is before it
    "ip": re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
#: All four kinds hold one of these characters, so texts and places far from any need no closer look.
SIGN = re.compile("[0-9@]")
#: The longest card numbers.
MOST_DIGITS = 19
#: A window shows a cell of characters and half as many on either side; the cell's tags are taken from it.
CELL, WINDOW = 32, 64
HIDDEN, TAGS, CHARS = 16, len(KINDS) + 1, 130
#: The tagger is trained on at most so many documents, so many windows of each, and so many windows in all.
SAMPLE_DOCS, DOC_WINDOWS, SAMPLE_WINDOWS = 4000, 8, 12_000

Span = tuple[str, int, int]


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if c in "0123456789"]  # not those of other scripts, nor raised ones


def _luhn(digits: list[int]) -> bool:
    doubled = [d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def _valid(kind: str, text: str) -> bool:
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in text.split("."))
    digits = _digits(text) if kind != "email" else []
    return kind == "email" or kind == "card" and 12 <= len(digits) <= MOST_DIGITS and _luhn(digits) or kind == "phone" and 9 <= len(digits) <= 15


def _matches(kind: str, text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches that do not overlap, in time linear in the text, however long its runs of letters or digits."""
    free = 0
    for m in PATTERNS[kind].finditer(text):
        start = m.start()
        if kind == "email":
            start = free + len(text[free:start].rstrip(LOCAL))
            free = m.end() if start < m.start() else m.start() + 1
            if start == m.start():
                continue
        yield start, m.end()


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) of the well-formed cases, by start, then kind."""
    if not SIGN.search(text):
        return []
    found = [(kind, start, end) for kind in KINDS for start, end in _matches(kind, text) if _valid(kind, text[start:end])]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _codes(text: str) -> np.ndarray:
    """Character numbers: ASCII from 1, all others alike; 0 is outside the text."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "uint32")
    return np.where(points < 128, points + 1, CHARS - 1).astype("uint8")


def windows(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The cells with a sign in or beside them, and their windows."""
    signs = np.flatnonzero(((codes >= 49) & (codes <= 58)) | (codes == 65)) // CELL
    cells = np.unique(np.concatenate([signs - 1, signs, signs + 1]))
    cells = cells[(cells >= 0) & (cells * CELL < len(codes))]
    edge = (WINDOW - CELL) // 2
    padded = np.concatenate([np.zeros(edge, "uint8"), codes, np.zeros(WINDOW, "uint8")])
    return cells, padded[cells[:, None] * CELL + np.arange(WINDOW)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _lstm(ids: np.ndarray, enter: np.ndarray, again: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states (time first), and what the gradient needs of each step."""
    h = c = np.zeros((ids.shape[1], HIDDEN), "float32")
    states, steps = [], []
    for now in ids:
        z = enter[now] + h @ again
        gates, new = _sigmoid(z[:, :3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN:])
        i, f, o = np.split(gates, 3, axis=1)
        before, held = c, h
        c = f * c + i * new
        h = o * np.tanh(c)
        states.append(h)
        steps.append((i, f, o, new, before, c, held))
    return np.stack(states), steps


def _lstm_gradient(ids: np.ndarray, again: np.ndarray, steps: list, d_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    d_enter, d_again = np.zeros((CHARS, 4 * HIDDEN), "float32"), np.zeros_like(again)
    d_h = d_c = np.zeros_like(d_states[0])
    for t in reversed(range(len(ids))):
        i, f, o, new, before, c, held = steps[t]
        d_h = d_h + d_states[t]
        tanh = np.tanh(c)
        d_c = d_c + d_h * o * (1 - tanh * tanh)
        d_z = np.hstack([d_c * new * i * (1 - i), d_c * before * f * (1 - f), d_h * tanh * o * (1 - o), d_c * i * (1 - new * new)])
        np.add.at(d_enter, ids[t], d_z)
        d_again += held.T @ d_z
        d_h, d_c = d_z @ again.T, d_c * f
    return d_enter, d_again


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis, keepdims=True))).squeeze(axis)


def _crf_gradient(scores: np.ndarray, moves: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient of the negative log-likelihood: expected minus observed tags and transitions."""
    steps, n, _ = scores.shape
    ahead, behind = [scores[0]], [np.zeros_like(scores[0])]
    for t in range(1, steps):
        ahead.append(_log_sum(ahead[-1][:, :, None] + moves, 1) + scores[t])
        behind.append(_log_sum(moves + (scores[-t] + behind[-1])[:, None, :], 2))
    behind.reverse()
    total = _log_sum(ahead[-1], 1)
    d_scores = np.exp(np.stack(ahead) + np.stack(behind) - total[None, :, None])
    d_moves = np.zeros_like(moves)
    for t in range(1, steps):
        both = ahead[t - 1][:, :, None] + moves + (scores[t] + behind[t])[:, None, :] - total[:, None, None]
        d_moves += np.exp(both).sum(0)
    np.subtract.at(d_moves, (tags[:-1].ravel(), tags[1:].ravel()), 1)
    d_scores[np.arange(steps)[:, None], np.arange(n), tags] -= 1
    return d_scores, d_moves


@dataclass
class Tagger:
    """Parameters: character inputs and recurrent weights of both directions, tag scores, transitions."""

    weights: list[np.ndarray]

    @staticmethod
    def new(seed: int = 3) -> Tagger:
        rng = np.random.default_rng(seed)
        shapes = [(CHARS, 4 * HIDDEN), (HIDDEN, 4 * HIDDEN)] * 2 + [(2 * HIDDEN, TAGS), (TAGS,), (TAGS, TAGS)]
        return Tagger([rng.normal(0, 0.2, s).astype("float32") for s in shapes])

    def _scores(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        enter, again, enter_back, again_back, out, bias, _ = self.weights
        forth, steps = _lstm(ids, enter, again)
        back, steps_back = _lstm(ids[::-1], enter_back, again_back)
        states = np.concatenate([forth, back[::-1]], axis=2)
        return states @ out + bias, states, steps, steps_back

    def train(self, seen: np.ndarray, tags: np.ndarray, rounds: int = 500, batch: int = 128, seed: int = 4) -> None:
        """Adam on random batches of windows (rows) and their tags."""
        rng = np.random.default_rng(seed)
        mean, square = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for step in range(1, rounds + 1 if len(seen) else 1):
            rows = rng.integers(0, len(seen), batch)
            ids, want = seen[rows].T, tags[rows].T
            scores, states, steps, steps_back = self._scores(ids)
            d_scores, d_moves = _crf_gradient(scores, self.weights[6], want)
            d_states = d_scores @ self.weights[4].T
            forth = _lstm_gradient(ids, self.weights[1], steps, d_states[:, :, :HIDDEN])
            back = _lstm_gradient(ids[::-1], self.weights[3], steps_back, d_states[::-1, :, HIDDEN:])
            d_out = np.einsum("tnh,tnk->hk", states, d_scores)
            for i, d in enumerate([*forth, *back, d_out, d_scores.sum((0, 1)), d_moves]):
                d = d / batch
                mean[i] = 0.9 * mean[i] + 0.1 * d
                square[i] = 0.99 * square[i] + 0.01 * d * d
                speed = 0.02 * min(1.0, 2 * (1 - step / (rounds + 1)))
                self.weights[i] -= (speed * mean[i] / (1 - 0.9**step) / (np.sqrt(square[i] / (1 - 0.99**step)) + 1e-6)).astype("float32")

    def decode(self, seen: np.ndarray) -> np.ndarray:
        """The likeliest sequence of tags of each window."""
        if not len(seen):
            return np.zeros((0, WINDOW), "int64")
        scores, moves = self._scores(seen.T)[0], self.weights[6]
        best, came = scores[0], []
        for now in scores[1:]:
            paths = best[:, :, None] + moves
            came.append(paths.argmax(1))
            best = paths.max(1) + now
        tags = [best.argmax(1)]
        for before in reversed(came):
            tags.append(before[np.arange(len(seen)), tags[-1]])
        return np.stack(tags[::-1], axis=1)

    def spans(self, texts: list[str]) -> list[list[Span]]:
        """Tagged spans of whole texts; the tags of overlapping windows are put together before spans are read."""
        held, out = [], []
        for text in texts:
            codes = _codes(text) if SIGN.search(text) else np.zeros(0, "uint8")
            held.append((len(codes), *windows(codes)))
        every = np.concatenate([w for _, _, w in held]) if held else np.zeros((0, WINDOW), "uint8")
        tags = [self.decode(every[at:at + 2048]) for at in range(0, len(every), 2048)]
        tags = np.concatenate(tags or [np.zeros((0, WINDOW), "int64")])[:, (WINDOW - CELL) // 2:(WINDOW + CELL) // 2]
        at = 0
        for text, (length, cells, _) in zip(texts, held):
            whole = np.zeros((length // CELL + 1) * CELL + 1, "int64")
            whole[(cells[:, None] * CELL + np.arange(CELL)).ravel()] = tags[at:at + len(cells)].ravel()
            at += len(cells)
            whole[length:] = 0
            edges = np.flatnonzero(np.diff(whole, prepend=0))
            out.append([(KINDS[whole[a] - 1], int(a), int(b)) for a, b in zip(edges, edges[1:]) if whole[a]])
        return out


def _plausible(kind: str, text: str) -> bool:
    """Whether a tagged text has the least that its kind needs."""
    if kind == "email":
        return re.fullmatch(r"\S+@\S+", text) is not None
    if kind == "phone":
        return 9 <= len(_digits(text)) <= 15 and not re.search(r"[^0-9+() .-]", text)
    shape = r"[0-9]+(\.[0-9]+){3}" if kind == "ip" else r"[0-9]([ -]?[0-9])+"
    return re.fullmatch(shape, text) is not None and _valid(kind, text)


def _split(kind: str, text: str, start: int, end: int) -> list[Span]:
    """The plausible spans in a tagged one: the whole, or those between its blanks that together cover most of it."""
    words = [(start + m.start(), start + m.end()) for m in re.finditer(r"[^\s-]+" if kind == "card" else r"\S+", text[start:end])]
    best, came = [(0, 0)], []  # of the first words: characters covered and spans (negative), and where the last span starts
    for last, (_, b) in enumerate(words):
        ways = [(best[last], last, False)]
        for first in range(last, max(-1, last - MOST_DIGITS), -1):
            a = words[first][0]
            if _plausible(kind, text[a:b]):
                ways.append(((best[first][0] + b - a, best[first][1] - 1), first, True))
        score, *step = max(ways)
        best.append(score)
        came.append(step)
    found, at = [], len(words)
    while at:
        first, taken = came[at - 1]
        if taken:
            found.append((kind, words[first][0], words[at - 1][1]))
        at = first
    return found[::-1]


def _additions(text: str, base: list[Span], tagged: list[Span]) -> list[Span]:
    """What the pattern spans lack: card numbers beside other numbers, and what the tags add.

    A card tag that is no card number points to the run of digits around it,
    which may be several numbers side by side.
    """
    runs = [(a, b) for a, b in _matches("card", text) if " " in text[a:b] and not _valid("card", text[a:b])] if SIGN.search(text) else []
    words = [("card", a + m.start(), a + m.end()) for a, b in runs for m in re.finditer("[^ ]+", text[a:b]) if _valid("card", m[0])]
    beside = [s for s in words if not any(s[1] < b[2] and b[1] < s[2] for b in base)]
    spans: dict[Span, None] = {}
    for kind, start, end in tagged:
        if kind == "card" and not _plausible(kind, text[start:end]):
            at = bisect_right(runs, start, key=lambda run: run[0]) - 1
            if at >= 0 and start < runs[at][1]:
                start, end = runs[at]
        spans[kind, start, end] = None
    found, free = beside, 0
    known = base + beside
    for span in sorted((s for span in spans for s in _split(span[0], text, *span[1:])), key=lambda s: (s[1], -s[2])):
        if span[1] >= free and not any(span[1] < b[2] and b[1] < span[2] for b in known):
            found.append(span)
            free = span[2]
    return found


def all_spans(texts: list[str], tagger: Tagger) -> list[tuple[list[Span], list[Span]]]:
    """For each text the spans of the patterns, and those with the tagger's additions."""
    out = []
    for text, tagged in zip(texts, tagger.spans(texts)):
        base = pattern_spans(text)
        out.append((base, sorted(base + _additions(text, base, tagged), key=lambda s: (s[1], KINDS.index(s[0])))))
    return out


def _card_shaped(text: str) -> list[Span]:
    """Numbers as long as a card's, whatever their check digit."""
    return [("card", a, b) for a, b in _matches("card", text) if 12 <= len(_digits(text[a:b])) <= MOST_DIGITS]


def examples(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Windows and tags of a text, with its pattern spans as labels.

    Every second phone number loses its country code first, so that the
    tagger learns the national form too, and every second card number comes
    twice, side by side.  Numbers with a wrong check digit are labelled as
    cards as well: the tagger learns their shape, the digit is checked later.
    """
    phones = [s for s in pattern_spans(text) if s[0] == "phone"]
    parts, changed, done, length = [], [], 0, 0
    for kind, start, end in sorted(phones[::2] + _card_shaped(text)[::2], key=lambda s: s[1]):
        shown = text[start:end]
        code = re.match(r"\+[0-9]+ ", shown)
        if start < done or kind == "phone" and not (code and len(_digits(shown[code.end():])) >= 9):
            continue
        copies = [shown[code.end():]] if kind == "phone" else [shown, shown]
        parts += [text[done:start], " ".join(copies)]
        length += start - done
        for copy in copies:
            changed.append((kind, length, length + len(copy)))
            length += len(copy) + 1
        done, length = end, length - 1
    local = "".join([*parts, text[done:]])
    codes = _codes(local)
    tags = np.zeros(len(codes) + 2 * WINDOW, "uint8")
    edge = (WINDOW - CELL) // 2
    for kind, start, end in [*_card_shaped(local), *pattern_spans(local), *changed]:
        tags[edge + start:edge + end] = KINDS.index(kind) + 1
    cells, seen = windows(codes)
    return seen, tags[cells[:, None] * CELL + np.arange(WINDOW)]


def drawn_examples(text: str, most: int) -> tuple[np.ndarray, np.ndarray]:
    """At most ``most`` of the ``examples`` of a text, drawn from all of it by its hash."""
    seen, tags = examples(text)
    rows = np.random.default_rng(crc32(text.encode("utf-8", "surrogatepass"))).permutation(len(seen))[:most]
    return seen[rows], tags[rows]


def learn_tagger(docs: DataFrame, sample: int = SAMPLE_DOCS, per_doc: int = DOC_WINDOWS, most: int = SAMPLE_WINDOWS) -> Tagger:
    """Trains on windows of at most ``sample`` documents with digits or @, those with the smallest hash.

    Each gives at most ``per_doc`` windows, drawn from its whole text; the
    first ``most`` windows in the order of the documents' hashes are used.
    """

    @F.pandas_udf("struct<seen:binary,tags:binary>")
    def labelled(texts: pd.Series) -> pd.DataFrame:
        found = [drawn_examples(t, per_doc) for t in texts]
        return pd.DataFrame({"seen": [s.tobytes() for s, _ in found], "tags": [t.tobytes() for _, t in found]})

    drawn = (docs.where(F.col("text").rlike(SIGN.pattern)).select(F.xxhash64("text").alias("draw")).distinct()
             .orderBy("draw").limit(sample))
    rows = (docs.select("text", F.xxhash64("text").alias("draw")).join(F.broadcast(drawn), "draw")  # ``sample`` numbers
            .select("draw", labelled("text").alias("x")).select("draw", "x.*")
            .orderBy("draw").limit(sample).collect())
    seen, tags = (np.frombuffer(b"".join(bytes(r[c]) for r in rows), "uint8").reshape(-1, WINDOW)[:most]
                  for c in ("seen", "tags"))
    tagger = Tagger.new()
    tagger.train(seen, tags)
    return tagger


def find_personal_data(text: Column, tagger: Tagger) -> Column:
    """A struct of ``base`` and ``spans``, lists of (kind, start, end) in code points; null texts have none."""
    span = "array<struct<kind:string,start:long,end:long>>"

    @F.pandas_udf(f"struct<base:{span},spans:{span}>")
    def found(texts: pd.Series) -> pd.DataFrame:
        named = lambda spans: [dict(zip(("kind", "start", "end"), s)) for s in spans]
        rows = [(named(a), named(b)) for a, b in all_spans([t or "" for t in texts], tagger)]
        return pd.DataFrame(rows, columns=["base", "spans"])

    return found(text)
