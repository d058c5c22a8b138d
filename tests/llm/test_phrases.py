"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from partylake.llm import phrases


def brute_force(rows, least, percent, top):
    counts, sizes = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            sizes[lang] += len(words)
            for n in (1, 2, 3):
                counts.setdefault(lang, Counter()).update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * b >= percent * a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in candidates.items()):
                continue
            score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, sizes[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


def texts(seed):
    rng = random.Random(seed)
    vocabulary = [w + e for w in ["the", "of", "New", "york", "É", "city", "a", "\x00", "日本", "x-y"] for e in ("", "s")]
    rows = []
    for _ in range(400):
        words = rng.choices(vocabulary, [30 / (i + 1) for i in range(20)], k=rng.randint(0, 40))
        rows.append((rng.choice(["en", "en", "de", None]), "".join(w + rng.choice([" ", " ", "  ", "\t", ", ", ".\n"]) for w in words)))
    rows += [("en", None), ("en", ""), (None, " .. "), ("fr", "one"), ("en", "the end " * 5000)] + [("en", "many copies of this text")] * 50
    return rows


@pytest.mark.parametrize("budget, chunk", [(8_000_000, 16 << 20), (200, 1000)])
def test_equals_a_plain_count(spark, monkeypatch, budget, chunk):
    monkeypatch.setattr(phrases, "BUDGET", budget)
    monkeypatch.setattr(phrases, "CHUNK", chunk)
    monkeypatch.setattr(phrases, "PARTS", 10)
    rows = texts(1)
    docs = spark.createDataFrame([(lang, text, "a", 1) for lang, text in rows], "lang string, text string, phrase string, n int")
    for top in (2000, 7):
        got = sorted(tuple(r) for r in phrases.collocations(docs.repartition(5), top=top).collect())
        assert got == brute_force(rows, 10, 50, top)


def test_scores_of_huge_counts_are_exact(spark):
    a, l, r = 900_000_000_001, 900_000_000_007, 912_345_678_901
    row = spark.createDataFrame([(a, l, r)], "a long, l long, r long").select(phrases._cut(1, "l", "r")).first()[0]
    assert row["score"] == 1000000 * a * a // (l * r)


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
