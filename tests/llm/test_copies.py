"""Exact copies, near copies and near vectors against brute force."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from cabflow.llm import exact_dedup, near_text, near_vectors
from cabflow.llm.components import components
from tests.llm import brute


@pytest.mark.parametrize("keep,best", [("smallest", min), ("largest", max)])
def test_exact_copies(odd_docs, odd_rows, keep, best):
    groups = defaultdict(list)
    for r in odd_rows:
        groups[(r[1] or "").translate(brute.LOWER)].append(r[0])
    found = exact_dedup.mark_copies(odd_docs, keep=keep).collect()
    assert len(found) == len(odd_rows)
    for r in found:
        own = groups[(r.text or "").translate(brute.LOWER)]
        assert (r.keep_id, r.group_size, r.kept) == (best(own), len(own), r.doc_id == best(own))


def test_a_text_with_most_rows_is_still_one_group(spark):
    docs = spark.createDataFrame([(k, "Same" if k % 3 else f"own {k}") for k in range(900)], "doc_id bigint, text string")
    kept = [r for r in exact_dedup.mark_copies(docs).collect() if r.kept]
    assert len(kept) == 301 and {r.group_size for r in kept if r.text == "Same"} == {600}


def test_of_rows_repeated_whole_one_stays(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], "doc_id bigint, text string")
    kept = [(r.doc_id, r.text) for r in exact_dedup.mark_copies(docs).collect() if r.kept]
    assert sorted(kept, key=str) == [(1, "a"), (None, "b")]


def test_near_copies(odd_docs, odd_rows):
    sets = {r[0]: brute.shingles(r[1]) for r in odd_rows}
    links = {i: [j for j, b in sets.items() if j != i and a & b and len(a & b) >= 0.8 * len(a | b)] for i, a in sets.items()}
    group = brute.components(sets, links)
    found = {r.doc_id: (r.class_id, r.n_links) for r in near_text.near_duplicates(odd_docs).collect()}
    assert found == {i: (group[i], len(links[i])) for i in sets}


@pytest.mark.parametrize("block,shingles", [(7, 8192), (30, 16), (30, 1)])
def test_near_copies_in_buckets_cut_into_blocks(spark, monkeypatch, block, shingles):
    monkeypatch.setattr(near_text, "BLOCK", block)
    monkeypatch.setattr(near_text, "SHINGLES_PER_ROW", shingles)
    base = [f"w{k}" for k in range(60)]
    rows = [(k, " ".join(base[:30] + [f"x{k}"] + base[30:])) for k in range(40)]
    found = near_text.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {(r.class_id, r.n_links) for r in found} == {(0, 39)}


def test_near_vectors(spark):
    rng = random.Random(5)
    base = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(12)]
    rows = [(k, [x + rng.gauss(0, 0.12) for x in base[k % 12]], k % 2) for k in range(240)]
    rows += [(300, None, 0), (301, [0.0] * 8, 0), (302, [float("nan")] * 8, 0), (303, [None] * 8, 0), (304, [], 0)]
    rows += [(305, rows[0][1], None), (306, rows[0][1], 0), (307, rows[0][1][:4], 0), (308, [x * 1e30 for x in rows[0][1]], 0)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int").cache()
    stored = {r.vec_id: (r.embedding, r.label) for r in vectors.collect()}

    def cosine(a, b):
        dot, size = sum(x * y for x, y in zip(a, b)), lambda v: math.sqrt(sum(x * x for x in v))
        return dot / size(a) / size(b)

    usable = {i: v for i, (v, y) in stored.items() if i < 300 or i in (306, 307, 308)}
    links = {i: [] for i in stored}
    for i, a in usable.items():
        links[i] = [j for j, b in usable.items() if j != i and stored[i][1] == stored[j][1] and len(a) == len(b) and cosine(a, b) >= 0.98]
    group = brute.components(stored, links)
    for pivots in (2000, 10):
        near_vectors.ROWS_PER_PIVOT, before = pivots, near_vectors.ROWS_PER_PIVOT
        try:
            found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.near_duplicates(vectors).collect()}
        finally:
            near_vectors.ROWS_PER_PIVOT = before
        assert found == {i: (len(links[i]), group[i], group[i] == i) for i in stored}


def _random_vectors(spark, n: int, sizes: tuple[int, ...] = (1,)):
    """Vectors without clusters, except that groups of these sizes lie close together."""
    rng = np.random.default_rng(n)
    base = np.repeat(rng.normal(size=(n, 16)), np.resize(sizes, n), axis=0)[:n]
    vectors = (base + rng.normal(size=base.shape) * 0.14).astype(np.float32)
    rows = [(k, v.tolist(), 0) for k, v in enumerate(vectors)]
    return vectors.astype(float), spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int").repartition(3)


@pytest.mark.parametrize("pivot_rows,numbers", [(100_000, 8_000_000), (400, 8_000_000), (100_000, 12_000), (400, 12_000)])
def test_near_vectors_in_cells_that_are_cut(spark, monkeypatch, pivot_rows, numbers):
    monkeypatch.setattr(near_vectors, "ROWS_PER_PIVOT", pivot_rows)
    monkeypatch.setattr(near_vectors, "CELL_NUMBERS", numbers)
    vectors, df = _random_vectors(spark, 1500, (1, 2, 30))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.98
    links = {k: [int(j) for j in np.flatnonzero(row) if j != k] for k, row in enumerate(near)}
    group = brute.components(links, links)
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.near_duplicates(df).collect()}
    assert found == {k: (len(links[k]), group[k]) for k in links}


def test_each_vector_is_sent_once_to_a_cell_that_holds_its_label(spark, monkeypatch):
    _, df = _random_vectors(spark, 5000)
    kind, sent = type(df), []
    sort = kind.sortWithinPartitions

    def counted(self, *columns, **options):
        sent.append(self.count())
        return sort(self, *columns, **options)

    monkeypatch.setattr(kind, "sortWithinPartitions", counted)
    assert near_vectors.near_duplicates(df).count() == 5000
    assert sent == [5000]


def test_components_of_long_chains(spark):
    edges = [(k, k + 1) for k in range(0, 60)] + [(200, 100), (100, 200), (7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {**dict.fromkeys(range(61), 0), 100: 100, 200: 100}


def test_empty_tables(spark, no_docs):
    assert exact_dedup.mark_copies(no_docs).count() == 0
    assert near_text.near_duplicates(no_docs).count() == 0
    none = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    assert near_vectors.near_duplicates(none).count() == 0
