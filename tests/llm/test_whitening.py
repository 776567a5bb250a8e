import math

import numpy as np
import pytest

from dimkit.llm import queries, whitening


def symmetric(eigenvalues, seed=0):
    basis, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(eigenvalues),) * 2))
    return basis @ np.diag(eigenvalues) @ basis.T


@pytest.mark.parametrize(
    "eigenvalues",
    [[5.0], [3.0, 2.0], [9, 7, 5, 3, 1, 0.5], [4, 4, 4, 1, 1, 0.2], [1, 1 - 1e-9, 1 - 2e-9, 0.1], [1e6, 1, 1e-3], list(range(60, 0, -1)), [7.0] * 5],
)
def test_components_equal_a_full_eigenvalue_decomposition(eigenvalues):
    matrix = symmetric(eigenvalues)
    values, vectors = whitening.leading_components(matrix, 32)
    expected = np.linalg.eigvalsh(matrix)[::-1][: len(values)]
    assert len(values) == min(32, len(eigenvalues))
    assert np.allclose(values, expected, rtol=0, atol=1e-13 * expected[0] * len(matrix))
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-12 * expected[0])


def test_directions_without_variance_are_left_out():
    values, _ = whitening.leading_components(symmetric([3, 1, 0, 0, 0]), 32)
    assert np.allclose(values, [3, 1])
    assert len(whitening.leading_components(np.zeros((4, 4)))[0]) == 0


def test_counts_equal_the_number_of_larger_eigenvalues():
    eigenvalues = [8, 5, 5, 2, -1, -3]
    diagonal, off = whitening.tridiagonal(symmetric(eigenvalues))
    for shift in (-4, -2, 0, 3, 6, 9):
        assert whitening.eigenvalues_above(shift, diagonal, off) == sum(e > shift for e in eigenvalues)


def rows_with_damage(width=6, n=400):
    rng = np.random.default_rng(1)
    vectors = (rng.standard_normal((n, width)) @ rng.standard_normal((width, width)) + 3).astype(np.float32)
    rows = [(i, v.tolist(), 7) for i, v in enumerate(vectors)]
    broken = [None, [], [1.0] * (width - 1), [1.0] * (width - 1) + [None], [math.nan] * width, [math.inf] * width, [1e30] * width]
    return vectors, [*rows, *((None, v, 0) for v in broken), rows[3]]


def test_the_query_whitens_every_whole_vector(spark, workdir):
    vectors, rows = rows_with_damage()
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, component int").repartition(5).write.parquet(f"{workdir}/embeddings.parquet")
    found = queries.whitened_embeddings(spark, workdir).toPandas()
    grid = np.floor(64 * np.vstack([vectors, vectors[3]]).astype(float)).astype(int) + 1_000_000
    n = len(grid)
    assert sorted(found["vec_id"]) == sorted([*range(n - 1), 3] * 6) and set(found["n"]) == {n}

    covariance = np.cov(grid.T.astype(float), bias=True)
    eigenvalues, axes = np.linalg.eigh(covariance)
    expected = (grid - grid.mean(axis=0)) @ axes[:, ::-1] / np.sqrt(eigenvalues[::-1])
    for component, rows in found.groupby("component"):
        values = rows.drop_duplicates("vec_id").set_index("vec_id")["whitened"].sort_index().to_numpy()
        wanted = expected[:-1, component - 1]
        assert np.allclose(values * np.sign(values[0] * wanted[0]), wanted, atol=1e-8)
        assert np.allclose(rows["explained"], eigenvalues[-component] / eigenvalues.sum())
    assert found["identity_error"].max() < 1e-10
    exact = {i: sum((n * int(x) - int(s)) ** 2 for x, s in zip(row, grid.sum(axis=0), strict=True)) for i, row in enumerate(grid[:-1])}
    assert dict(zip(found["vec_id"], found["deviation"], strict=True)) == exact


def test_tables_without_whole_or_varied_vectors_give_no_components(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [2.0, 3.0]), (2, [2.0, 3.0])]):
        vectors = spark.createDataFrame(rows, schema)
        model = whitening.fit_whitening(vectors)
        whitened = whitening.whiten(vectors, model)
        assert [r["whitened"] for r in whitened.collect()] == [[] for r in rows if r[1]]
        assert whitening.identity_error(whitened, len(model.variances)) == 0
