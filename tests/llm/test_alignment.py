"""Token alignment against a plain alignment, token by token."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from partylake.llm import alignment

# Made-up texts: other scripts, control characters, and strings that look like special tokens.
TEXTS = ["The quick brown fox.", " two  spaces ", "<|endoftext|> is text", "<s></s><unk>", "naïve café 日本語 🙂", "tab\tand\r\nlines\n\n", "x",
         " ", "a▁b", "\x00\x01", "é", "﻿start", "The quick brown fox.", "", None, "word " * 3000, "<0x41> 12345 3.14"]


def plain(texts):
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/{alignment.BYTE_LEVEL}")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/{alignment.PIECES}")
    alphabet = alignment.byte_alphabet()
    aligned = []
    for text in texts:
        one = [(i, bytes(alphabet[c] for c in a.id_to_token(i))) for i in a.encode(" " + (text or ""), add_special_tokens=False).ids]
        two = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
               for i in b.encode(text or "")]
        want = (" " + (text or "")).encode()
        if not text or b"".join(x for _, x in one) != want or b"".join(x for _, x in two) != want:
            aligned.append(None)
            continue
        spans = []
        for tokens in (one, two):
            at, out = 0, []
            for i, x in tokens:
                out.append((i, at, at + len(x)))
                at += len(x)
            spans.append(out)
        cuts = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
        groups = [[[i for i, s, e in side if low <= s and e <= high] for side in spans] for low, high in zip([0] + cuts, cuts)]
        links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e] if len(want) < 9999 else None
        if links is None:  # the long text repeats one word that both tokenizers keep whole
            links = [(x[0], y[0]) for x, y in groups]
            assert all(len(x) == len(y) == 1 for x, y in groups)
        aligned.append((len(one), len(two), groups, links))
    counts = Counter(p for x in aligned if x for p in set(x[3]))
    highest = Counter()
    for (i, _), n in counts.items():
        highest[i] = max(highest[i], n)
    for x in aligned:
        if x is None:
            yield 0, 0, 0, 0, 0, 0, ""
            continue
        n_a, n_b, groups, links = x
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        yield (n_a, n_b, len(groups), len(links), sum(counts[p] == highest[p[0]] for p in links), sum(counts[p] for p in links),
               hashlib.sha256(text.encode()).hexdigest())


def test_equals_plain_alignment(spark, monkeypatch):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n int, pair string")
    want = dict(enumerate(plain(TEXTS)))
    assert {r[0]: tuple(r[1:]) for r in alignment.align_tokens(docs.repartition(3)).collect()} == want
    assert sum(w[0] == 0 for w in want.values()) < 5
    aligner = alignment.Aligner(os.environ["TOKENIZER_DIR"])
    rows = lambda texts: aligner.align(texts).drop(["pairs", "times"]).to_pylist()
    assert [row for t in TEXTS for row in rows([t])] == rows(TEXTS)


def test_long_runs_of_one_character():
    aligner = alignment.Aligner(os.environ["TOKENIZER_DIR"])
    a = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{alignment.BYTE_LEVEL}")
    for sign in (" ", "a", "\n", "é", "=", "日"):
        text = sign * 300_000 + "b"
        assert aligner.a.encode_ordinary(text) == a.encode(text, add_special_tokens=False).ids


def test_repeated_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "one"), (1, "one"), (None, "two words"), (None, None)], "doc_id long, text string")
    got = sorted(tuple(r[:5]) for r in alignment.align_tokens(docs).na.fill(-1).collect())
    assert [r[0] for r in got] == [-1, -1, 1, 1] and got[2] == got[3]
    assert alignment.align_tokens(docs.limit(0)).count() == 0
