"""Groups of near vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from partylake.llm import nearvec


def brute_force(rows, cosine):
    good = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(np.array(v, float)).all() and np.any(v)}
    ids = sorted(good)
    m = np.array([np.pad(good[i], (0, 20 - len(good[i]))) for i in ids])
    m /= np.abs(m).max(1, keepdims=True)
    m /= np.linalg.norm(m, axis=1, keepdims=True)
    near = m @ m.T >= cosine
    np.fill_diagonal(near, False)
    least = np.array(ids)
    while True:
        new = np.minimum(least, np.where(near, least[None, :], 1 << 60).min(1))
        if (new == least).all():
            break
        least = new
    found = {i: (int(n), int(c)) for i, n, c in zip(ids, near.sum(1), least)}
    return {i: found.get(i, (0, i)) for i, _ in rows}


def sample(n, seed):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, 20))
    spread = rng.uniform(0.05, 0.35, n)
    near = centres[rng.integers(0, 12, n)] + spread[:, None] * rng.normal(size=(n, 20))
    data = np.where(rng.random(n)[:, None] < 0.5, near, rng.normal(size=(n, 20)))
    rows = [[float(x) for x in v] for v in data] + [[1.0, 2.0]] * 150
    rows += [None, [], [0.0] * 20, [1.0, None], [float("nan")] * 20, [float("inf"), 1.0], [-0.0, 3.0], [0.0, 3.0], [1e-200, 2e-200], [1e200, 2e200]]
    return list(zip(rng.permutation(len(rows) * 3)[:len(rows)].tolist(), rows))


@pytest.mark.parametrize("small", [False, True])
def test_equals_all_pairs(spark, monkeypatch, small):
    if small:  # long lists are dealt out to several tasks
        monkeypatch.setattr(nearvec, "SHARD", 7)
        monkeypatch.setattr(nearvec, "ROWS", 5)
    rows = sample(700, 3)
    df = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, v array<double>, copies int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in nearvec.near_vectors(df.repartition(4)).collect()}
    want = brute_force(rows, 0.95)
    assert {i: (got.get(i), w) for i, w in want.items() if got.get(i) != w} == {} and len(got) == len(want)


def test_recall_with_few_probes_for_many_lists(spark):
    """Pairs at the limit itself among vectors of random directions: nearly all are found, and none below it."""
    rng = np.random.default_rng(5)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    a = unit(rng.normal(size=(3000, 48)))
    aside = rng.normal(size=a.shape)
    aside = unit(aside - (aside * a).sum(1, keepdims=True) * a)
    for cosine, low, high in ((0.951, 0.99, 1.0), (0.949, 0.0, 0.0)):
        b = cosine * a + np.sqrt(1 - cosine ** 2) * aside
        rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([a, b]))]
        got = nearvec.near_vectors(spark.createDataFrame(rows, "vec_id long, v array<double>")).collect()
        assert low <= np.mean([r.n_links == 1 for r in got]) <= high


def test_repeated_ids_and_no_vectors(spark):
    rows = [(4, [1.0, 0.0]), (4, [2.0, 0.0]), (2, [1.0, 0.0]), (None, [1.0, 0.0]), (3, None)]
    df = spark.createDataFrame(rows, "vec_id long, v array<float>")
    assert sorted(tuple(r) for r in nearvec.near_vectors(df).collect()) == [(2, 1, 2), (3, 0, 3), (4, 1, 2)]
    assert nearvec.near_vectors(df.where("v IS NULL")).count() == 2 - 1
    assert nearvec.near_vectors(df.limit(0)).count() == 0
