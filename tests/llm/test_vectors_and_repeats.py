"""Vector search, hard negatives, whitening and repeated passages against brute-force versions.

All rows here are made up for the tests.
"""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from beatwise.llm import suffix_dedup
from beatwise.llm.hard_negatives import SplitTree, mine_hard_negatives
from beatwise.llm.suffix_dedup import remove_repeats
from beatwise.llm.suffix_sort import sorted_suffixes
from beatwise.llm.vector_search import top_products
from beatwise.llm.whitening import eigen, whiten

VECTORS = "vec_id long, label int, embedding array<double>, rank string, block string"


def vector_rows(count=400, width=6):
    """Clustered vectors with ties, a repeated row, and rows that take no part."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(8, width))
    x = (centres[rng.integers(0, 8, count)] + 0.1 * rng.normal(size=(count, width))).round(1)
    rows = [(i, int(i % 4), [float(c) for c in v], "a", None) for i, v in enumerate(x)]
    odd = [(500, 1, None, "a", None), (600, 2, [None] * width, "a", None), (700, 3, [float("nan")] * width, "a", None), (None, 1, rows[3][2], "b", None), (800, None, rows[5][2], "b", None)]
    return rows, [*rows, rows[7], *odd]


def whole(rows):
    ok = [r for r in rows if r[0] is not None and r[2] and all(c is not None and np.isfinite(c) for c in r[2])]
    return ok, np.floor(256 * np.array([r[2] for r in ok]))


def test_search_equals_brute_force(spark):
    _, rows = vector_rows()
    ok, x = whole(rows)
    ids, expected = np.array([r[0] for r in ok]), []
    for i in np.flatnonzero(ids % 50 == 0):
        scores = x @ x[i]
        scores[i] = -np.inf
        expected += [(ids[i], k + 1, ids[j], int(scores[j])) for k, j in enumerate(np.lexsort((ids, -scores))[:5])]
    found = top_products(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 50 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_search_visits_few_blocks_of_clustered_vectors(spark, monkeypatch):
    from beatwise.llm import block_search

    rows, _ = vector_rows(800)
    monkeypatch.setattr(block_search, "BLOCK", 10)
    monkeypatch.setattr(block_search, "FIRST", 1)
    visited, plain = [], block_search.staged

    def staged(df, label):
        out = plain(df, label)
        if label in ("due", "home"):
            visited.append(out.count())
        return out

    monkeypatch.setattr(block_search, "staged", staged)
    found = top_products(spark.createDataFrame(rows, VECTORS), F.col("vec_id") == 0)
    assert found.count() == 5
    assert sum(visited) < 40  # of at least 80 blocks


def test_hard_negatives_equal_brute_force(spark):
    _, rows = vector_rows()
    ok, x = whole([r for r in rows if r[1] is not None])
    ids, labels, expected = np.array([r[0] for r in ok]), np.array([r[1] for r in ok]), []
    for i in np.flatnonzero(ids % 100 == 0):
        scores = (x @ x[i]).astype(int)
        order = [j for j in np.lexsort((ids, -scores)) if j != i]
        for p in [j for j in order if labels[j] == labels[i]][:5]:
            near = [j for j in order if labels[j] != labels[i] and 30 * scores[p] <= 100 * scores[j] <= 90 * scores[p]]
            expected += [(ids[i], ids[p], k + 1, ids[j], scores[p], scores[j]) for k, j in enumerate(near[:10])]
    found = mine_hard_negatives(spark.createDataFrame(rows, VECTORS))
    assert len(expected) > 100
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_tree_drops_only_leaves_outside_the_annulus():
    x = np.random.default_rng(2).normal(size=(600, 3)) * [5, 1, 1]
    tree = SplitTree(x)
    leaf, _, seen = tree.place(x)
    tree.ranges = {node: np.stack([np.full((len(p), len(p)), np.inf), np.full((len(p), len(p)), -np.inf)]) for node, p in tree.points.items()}
    for node, near, away in seen:
        for i in np.unique(near):
            tree.ranges[node][:, :, i] = away[near == i].min(0), away[near == i].max(0)
    opened = 0
    for q in x[:40]:
        away = np.sqrt(((x - q) ** 2).sum(1))
        open_ = {leaf for leaf, _, _ in tree.open_leaves(q, 1.0, 1.5)}
        assert set(leaf[(away >= 1.0) & (away <= 1.5)]) <= open_
        opened += len(open_)
    assert opened < 40 * len(set(leaf)) / 2


@pytest.mark.parametrize("job", [lambda d: top_products(d, F.col("vec_id") % 50 == 0), mine_hard_negatives, whiten])
def test_vector_jobs_take_tables_without_usable_vectors(spark, job):
    rows = [(0, 1, None, "a", None), (50, 1, [float("inf")], "a", None)]
    assert job(spark.createDataFrame(rows, VECTORS)).count() == 0
    assert job(spark.createDataFrame([], VECTORS)).count() == 0


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1, 1e-3], [5, 5 * (1 + 1e-7), 5 * (1 + 1e-9), 2, 2, 1], [1e8, 1, 1, 1, 1e-3, 0]])
def test_eigenvectors_are_right_to_double_precision(values):
    q = np.linalg.qr(np.random.default_rng(0).normal(size=(6, 6)))[0]
    a = q @ np.diag(values) @ q.T
    a = (a + a.T) / 2
    found, x = eigen(a)
    assert np.allclose(found, sorted(values, reverse=True), rtol=0, atol=1e-14 * max(values))
    assert np.abs(x.T @ x - np.eye(6)).max() < 1e-14
    assert np.abs(a @ x - x * found).max() < 1e-14 * max(values)


def test_whitening_is_exact_and_uncorrelated(spark):
    _, rows = vector_rows()
    ok = [r for r in rows if r[2] and all(c is not None and np.isfinite(c) for c in r[2])]
    x = np.floor(1024 * np.array([r[2] for r in ok])).astype(int) + 100_000
    n, sums = len(x), x.sum(0)
    found = whiten(spark.createDataFrame(rows, VECTORS), 4).toPandas()
    assert len(found) == 4 * n and set(found["n"]) == {n}
    assert sorted(found[found["component"] == 1]["deviation"]) == sorted(((n * x - sums) ** 2).sum(1))
    assert found["identity_error"].max() < 1e-9
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    first = np.abs((x - sums / n) @ axes[:, -1] / np.sqrt(values[-1]))
    assert np.allclose(sorted(first), sorted(found[found["component"] == 1]["whitened"].abs()))
    assert np.isclose(found[found["component"] == 1]["explained"].iloc[0], values[-1] / values.sum())


def test_component_without_variance_is_null(spark):
    rows = [(i, 0, [float(i), 1.0], "a", None) for i in range(5)]
    found = whiten(spark.createDataFrame(rows, VECTORS)).toPandas()
    assert found[found["component"] == 2]["whitened"].isna().all()
    assert found["identity_error"].max() < 1e-9


@pytest.mark.parametrize("letters,depth,held", [(1, 100, 10), (2, 5, 1), (2, 100, 1000), (3, 20, 7)])
def test_suffixes_come_in_order_with_their_common_prefixes(letters, depth, held):
    rng = np.random.default_rng(letters)
    for size in range(60):
        text = bytes(rng.integers(97, 97 + letters, size).astype(np.uint8)) * (1 + size % 3)
        found = list(sorted_suffixes(np.frombuffer(text, np.uint8), depth, held))[::-1]
        at = [int(i) >> 8 for part in found for i in part]
        common = [int(i) & 255 for part in found for i in part]
        suffixes = [text[i : i + depth] for i in at]
        assert sorted(at) == list(range(len(text))) and suffixes == sorted(suffixes)
        for x, y, c in zip(suffixes, suffixes[1:], common[1:]):
            assert x[:c] == y[:c] and (c == depth or x[c : c + 1] != y[c : c + 1])


def without_repeats(rows):
    """Rows sorted by id, window by window."""
    seen, out = set(), []
    for doc_id, text in rows:
        text = (text or "").encode()
        gone, new = np.zeros(len(text), bool), []
        for i in range(len(text) - 99):
            if text[i : i + 100] in seen:
                gone[i : i + 100] = True
            seen.add(text[i : i + 100])
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        left = np.frombuffer(text, np.uint8)[~gone].tobytes()
        out.append((doc_id, len(text), int(gone.sum()), runs, hashlib.sha256(left).hexdigest()))
    return out


@pytest.mark.parametrize("crowd", [20_000, 1])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(suffix_dedup, "CROWD", crowd)
    rng = np.random.default_rng(3)
    passages = ["".join(map(chr, rng.integers(97, 100, 300))) for _ in range(6)] + ["a" * 1000, "é" * 400, "again and " * 60]
    rows = [
        (i, "".join(passages[j][a : a + b] for j, a, b in zip(rng.integers(0, 9, 5), rng.integers(0, 150, 5), rng.integers(40, 300, 5))))
        for i in range(50)
    ]
    rows += [(50, None), (51, ""), (52, "x" * 99), (53, rows[0][1]), (54, "so it goes " * 30_000)]
    docs = spark.createDataFrame([(*r, "n") for r in rows[::-1]], "doc_id long, text string, start string").repartition(5)
    assert sorted(map(tuple, remove_repeats(docs).collect())) == without_repeats(rows)


def test_repeats_among_rows_with_repeated_or_missing_ids(spark):
    long, other = "".join(map(chr, np.random.default_rng(1).integers(97, 123, 400))), "".join(map(chr, np.random.default_rng(2).integers(97, 123, 400)))
    rows = [(1, long), (1, long), (None, long), (None, None), (2, other)]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["n_bytes"], r["n_removed"]) for r in found) == [(0, 0, 0), (0, 400, 400), (1, 400, 0), (1, 400, 0), (2, 400, 0)]
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
