"""Near-duplicate groups and connected components against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from partylake.llm import neardup
from partylake.operators.components import components


def groups(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def shingles(text, size):
    words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(data, size, percent):
    sets = {i: shingles(t, size) for i, t in data}
    ids = sorted(sets)
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    group = groups(ids, links)
    return {i: (len(sets[i]), group[i]) for i in ids}


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(200, 260)] + [(7, 7), (3, 2), (2, 3)]
    links += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(90)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links + [(None, 3)], "x long, y long")).collect()}
    want = groups({n for link in links for n in link}, links)
    assert got == {n: c for n, c in want.items() if n != c}
    assert components(spark.createDataFrame([], "x long, y long")).count() == 0


@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
def test_groups_equal_brute_force(spark, size, percent):
    """Copies of one text at all distances, so that many pairs lie on both sides of the limit."""
    rng = random.Random(size)
    word = lambda: rng.choice("aeiou") + rng.choice("bcdfg") + rng.choice("aeiou") + rng.choice("xyz")
    data = []
    for family in range(5):
        text = [word() for _ in range(rng.choice([12, 60, 150]))]
        for _ in range(60 if family else 200):
            copy = list(text)
            for _ in range(rng.randint(0, len(text) // 15 + 1)):
                at = rng.randrange(len(copy))
                copy[at:at + 1] = rng.choice([[word()], [], [word(), word()]])
            data.append((" " if family % 2 else "\n").join(copy))
    data += [" ".join(word() for _ in range(rng.randint(1, 30))) for _ in range(80)]
    data += [None, "", " \n", "One", "one", "One two", "ONE\ttwo", "É a b", "é a b", "w " * 30_000]
    rng.shuffle(data)
    rows = list(enumerate(data))
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in rows] + [(None, "one", 1, "x")], "doc_id long, text string, n long, rep string")
    got = neardup.near_duplicates(df.repartition(5), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows, size, percent)
    assert len(got) == len(rows)


def test_repeated_ids_and_empty_tables(spark):
    df = spark.createDataFrame([(4, "a b c d"), (4, "a b c d"), (4, "other words here"), (9, "other words here")], "doc_id long, text string")
    got = neardup.near_duplicates(df)
    assert sorted(r.component_id for r in got.collect()) == [4] * 4
    assert neardup.near_duplicates(df.limit(0)).count() == 0


def test_both_texts_of_a_repeated_id_are_searched(spark):
    sets = {(1, 10): range(0, 10), (1, 11): range(100, 110), (2, 12): range(0, 10), (3, 13): range(100, 110)}
    rows = [(rep, set1, rep, 10, [0] * 8, np.array(s, "int64").tobytes()) for (rep, set1), s in sets.items()]
    unsettled = spark.createDataFrame(rows, "rep long, set1 long, component long, n long, parity array<long>, shingles binary")
    assert {(r.a, r.b) for r in neardup._rest(unsettled, 80).collect()} == {(2, 1), (3, 1)}


def test_candidates_grow_with_the_copies(spark, monkeypatch):
    """Twice as many near copies of one text give about twice the pairs that are looked at."""
    rng = random.Random(8)
    text = [f"w{rng.randrange(10**6)}" for _ in range(80)]
    confirmed, pairs = neardup._Links.confirmed, []
    monkeypatch.setattr(neardup._Links, "confirmed", lambda self, found: pairs.append(found.count()) or confirmed(self, found))
    seen = []
    for n in (400, 800):
        copies = [" ".join(w if rng.random() > 0.02 else "changed" + str(rng.randrange(10**6)) for w in text) for _ in range(n)]
        pairs.clear()
        neardup.near_duplicates(spark.createDataFrame(list(enumerate(copies)), "doc_id long, text string"), 3, 85).count()
        seen.append(sum(pairs))
    assert seen[1] < 2.6 * seen[0]
