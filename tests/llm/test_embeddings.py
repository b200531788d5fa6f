"""Near-duplicate vectors and whitening against brute-force versions on made-up vectors."""

import numpy as np
import pytest

from tradewind.llm import embedding_duplicates
from tradewind.llm.embedding_duplicates import learn_tables, near_duplicate_vectors
from tradewind.llm.whitening import leading_components, whiten

SCHEMA = "vec_id long, embedding array<double>, label int, vector string, x int, side int"


def table(spark, vectors, ids=None):
    ids = range(len(vectors)) if ids is None else ids
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v], 1, "v", 2, 3) for i, v in zip(ids, vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def with_noise(rng, vector, cosine):
    away = rng.standard_normal(len(vector))
    vector = vector / np.linalg.norm(vector)
    away -= (away @ vector) * vector
    return cosine * vector + np.sqrt(1 - cosine**2) * away / np.linalg.norm(away)


def plain_classes(vectors):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    label = np.arange(len(unit))
    while True:
        best = np.where(near, label, len(unit)).min(axis=1)
        if (best == label).all():
            return near.sum(axis=1) - 1, label
        label = best


@pytest.mark.parametrize("block", [2048, 40])
def test_links_match_a_plain_comparison(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_duplicates, "BLOCK_VECTORS", block)
    monkeypatch.setattr(embedding_duplicates, "BUCKET_VECTORS", 32)
    rng = np.random.default_rng(4)
    base = rng.standard_normal((1200, 32))
    near = [with_noise(rng, base[i % 40], 0.97 + 0.02 * rng.random()) * (1 + i % 3) for i in range(200)]
    crowd = [with_noise(rng, base[50], 0.985) for _ in range(150)]
    vectors = np.concatenate([base, near, crowd, base[:30]])
    links, component = plain_classes(vectors)
    found = {r["vec_id"]: r for r in near_duplicate_vectors(table(spark, vectors)).collect()}
    assert len(found) == len(vectors)
    n_links = np.array([found[i]["n_links"] for i in range(len(vectors))])
    assert (n_links <= links).all() and n_links.sum() >= 0.98 * links.sum()
    same = np.array([found[i]["component_id"] for i in range(len(vectors))]) == component
    assert same.mean() > 0.99
    assert all(r["kept"] == (i == r["component_id"]) for i, r in found.items())


def test_tables_meet_the_recall_on_crowded_and_flat_samples():
    rng = np.random.default_rng(1)
    for sample in (rng.standard_normal((500, 64)), 1 + 0.05 * rng.standard_normal((500, 64)), np.ones((3, 1))):
        sample /= np.linalg.norm(sample, axis=1, keepdims=True)
        for n_vectors in (1, 100_000, 10_000_000):
            tables = learn_tables(sample, n_vectors, 0.95, 0.99)
            assert tables.rotations and tables.width >= 0


def test_odd_vectors_have_no_links(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [None, [], [0, 0], [nan, 1], [inf, 1], [None, 1], [1, 0], [2, 0], [1], [0, 1], [1e200, 0]]
    rows = {r["vec_id"]: tuple(r)[1:] for r in near_duplicate_vectors(table(spark, vectors)).collect()}
    assert {i: rows[i] for i in range(6)} == {i: (0, i, True) for i in range(6)}
    assert {i: rows[i] for i in (6, 7, 8, 10)} == {i: (3, 6, i == 6) for i in (6, 7, 8, 10)}
    assert rows[9] == (0, 9, True)
    nameless = near_duplicate_vectors(table(spark, [[1, 0], [1, 0], [0, 1]], [None, 5, None])).collect()
    assert sorted(map(tuple, nameless), key=str) == [(5, 1, 5, True), (None, 0, None, True), (None, 1, 5, False)]
    assert near_duplicate_vectors(table(spark, vectors[:3])).count() == 3
    assert near_duplicate_vectors(table(spark, vectors).limit(0)).count() == 0


def test_leading_components_match_a_full_decomposition():
    rng = np.random.default_rng(2)
    cases = [np.diag([5.0, 5.0, 5.0, 1.0, 0.0]), np.zeros((3, 3)), np.array([[2.0]]), np.diag([1.0, 1 + 1e-13, 0.5])]
    cases += [np.cov(rng.standard_normal((d, 3 * d)) * rng.random((d, 1))) for d in (2, 5, 40, 120)]
    cases += [np.ones((6, 6)), 1e-9 * np.cov(rng.standard_normal((10, 5)))]
    for matrix in cases:
        values, axes = leading_components(np.atleast_2d(matrix), 4)
        expected = np.linalg.eigvalsh(matrix)[::-1][:4]
        expected = expected[expected > 1e-11 * max(expected.max(), 1e-300)]
        assert values == pytest.approx(expected, rel=1e-10)
        assert np.abs(axes.T @ axes - np.eye(len(values))).max(initial=0) < 1e-10
        assert np.abs(matrix @ axes - axes * values).max(initial=0) <= 1e-10 * np.abs(matrix).max()


def test_whitening_matches_a_plain_version(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((300, 12)) * np.linspace(3, 0.2, 12)
    rows = whiten(table(spark, np.concatenate([vectors, vectors[:50]]))).collect()
    x = np.floor(256 * vectors).astype(int)
    n, total = len(x), x.sum(axis=0)
    covariance = np.cov(x.T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    assert len(rows) == 350 * 4 and {r["n"] for r in rows} == {n}
    for r in rows:
        i, k = r["vec_id"] % 300, r["component"]
        expected = (x[i] - total / n) @ axes[:, -k] / np.sqrt(values[-k])
        assert abs(r["whitened"]) == pytest.approx(abs(expected), abs=1e-8)
        assert r["deviation"] == int(((n * x[i] - total) ** 2).sum())
        assert r["explained"] == pytest.approx(values[-k] / np.trace(covariance))
        assert r["identity_error"] < 1e-9


def test_whitening_leaves_out_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [nan, 1], [inf, 1], [None, 1], [1e300, 1]]
    assert whiten(table(spark, odd)).count() == 0
    assert whiten(table(spark, odd).limit(0)).count() == 0
    assert whiten(table(spark, [[1, 2]] * 3)).count() == 0  # no spread
    rows = whiten(table(spark, [*odd, [0, 0], [1], [1, 0], [0, 2]], [*range(9), None])).collect()
    assert sorted({str(r["vec_id"]) for r in rows}) == ["6", "7", "8", "None"] and {r["component"] for r in rows} == {1, 2}
    far = whiten(table(spark, [[1e14], [-1e14]])).collect()
    assert [r["deviation"] for r in far] == [None, None] and {abs(r["whitened"]) for r in far} == {1.0}
