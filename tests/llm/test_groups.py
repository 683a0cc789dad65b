"""Near-duplicate texts and vectors against brute force."""

from __future__ import annotations

import contextlib
import io
import random

import numpy as np
import pytest

from lakestrata.llm.components import connected_components
from lakestrata.llm.simhash import fingerprint, group_near_duplicates, link_fingerprints
from lakestrata.llm import vectors
from lakestrata.llm.vectors import group_near_vectors
from tests.llm.conftest import ODD


def labels(nodes, links) -> dict:
    """The smallest node that each one reaches."""
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def test_components(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(40)] + [(100 + rng.randrange(60), 100 + rng.randrange(60)) for _ in range(40)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert found == labels(linked, links)


def test_all_near_fingerprints_are_linked(spark):
    rng = random.Random(5)
    marks = [rng.getrandbits(63) for _ in range(60)]
    for _ in range(300):
        marks.append(rng.choice(marks) ^ 1 << rng.randrange(63) ^ 1 << rng.randrange(63))
    marks = [*{*marks, -1, 0, 1}]
    found = link_fingerprints(spark.createDataFrame([(m,) for m in marks], "fingerprint long"), 2).collect()
    near = [(a, b) for a in marks for b in marks if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2]
    assert labels(marks, [(r.a, r.b) for r in found]) == labels(marks, near)


def test_odd_texts_have_groups(docs_of):
    rows = group_near_duplicates(docs_of(ODD + [(9, "PLAIN  words\there.")])).collect()
    assert sorted((str(r.doc_id), r.component_id) for r in rows) == sorted(
        [("1", 1), ("2", 1), ("3", 1), ("4", 4), ("4", 4), ("None", 4), ("9", 4)]
    )
    assert fingerprint("", 3) == 0
    assert group_near_duplicates(docs_of(ODD).limit(0)).count() == 0


@pytest.mark.parametrize("size", [0, 300])
def test_vectors(spark, size):
    rng = np.random.default_rng(6)
    x = rng.standard_normal((size, 8))
    x[: size // 2] = x[:3].repeat(size // 6, 0)[: size // 2] + 0.15 * rng.standard_normal((size // 2, 8)) if size else 0
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (901, []), (902, [0.0] * 8), (903, [float("nan")] * 8), (904, [1.0, None] + [1.0] * 6), (905, [1.0])]
    table = spark.createDataFrame(rows + rows[:2] + odd, "vec_id long, embedding array<double>")
    found = sorted(tuple(r) for r in group_near_vectors(table).collect())
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    copies = np.ones(size, int)
    copies[:2] = 2
    group = labels(range(size), [(int(a), int(b)) for a, b in np.argwhere(near)])
    want = [(i, int(near[i] @ copies) - 1, group[i], i == group[i]) for i in [*range(size), *range(len(rows[:2]))]]
    odd_links = [(i, 0, i, True) for i, _ in odd]
    if not size:  # the only usable length is then that of one odd vector
        assert found == odd_links
    else:
        assert found == sorted(want + odd_links)


def test_vectors_of_several_shards_and_lengths(spark, monkeypatch):
    monkeypatch.setattr(vectors, "SHARD", 150)
    monkeypatch.setattr(vectors, "LARGEST_SHARD", 250)
    rng = np.random.default_rng(7)
    long = np.repeat(rng.standard_normal((60, 16)), 20, 0) + 0.2 * rng.standard_normal((1200, 16))
    short = np.repeat(rng.standard_normal((20, 3)), 5, 0)
    rows = [(i, v.tolist()) for i, v in enumerate([*long, *short])]
    found = {r.vec_id: r for r in group_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    links, true = 0, 0
    for x, first in ((long, 0), (short, len(long))):
        unit = x / np.linalg.norm(x, axis=1, keepdims=True)
        exact = (unit @ unit.T >= 0.9).sum(1) - 1
        got = np.array([found[first + i].n_links for i in range(len(x))])
        assert (got <= exact).all() and exact.sum() > 0
        links, true = links + got.sum(), true + exact.sum()
        if x is short:
            assert (got == exact).all()
    assert links >= 0.9 * true and len(found) == len(rows)


def test_each_shard_is_searched_once(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(60, 8))
    x[20:40] = x[0] + rng.normal(size=(20, 8)) * 0.01
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, vector array<double>")
    found = vectors.near_pairs(rows, x[:2], 2, 0.9)
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        found.explain()
    assert plan.getvalue().count("FlatMapCoGroupsInArrow") == 1
    a, b = np.nonzero(x @ x.T >= 0.9)
    assert sorted(map(tuple, found.collect())) == sorted((i, j) for i, j in zip(a.tolist(), b.tolist()) if i != j)
