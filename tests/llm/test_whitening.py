"""Tests for whitening against a reference eigendecomposition, and for its SVD solver against known singular values."""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import CONFLICTING_COLUMNS, create_docs_df
from trackrecord.llm.bidiagonal import (
    bidiagonalise,
    right_singular_vectors,
    squared_singular_values,
)
from trackrecord.llm.queries import whitened_embeddings
from trackrecord.llm.whitening import fit, identity_error, whiten

pytestmark = pytest.mark.usefixtures("overlapping")

SPECTRA = {
    "even": np.linspace(1, 0.8, 48),
    "graded": 10.0 ** -np.linspace(0, 7, 48),
    "all tied": np.ones(48),
    "tied in groups": np.repeat([1, 0.5 + 1e-14, 0.5, 1e-3], 12),
    "a rounding apart": 1 - 1e-15 * np.arange(48),
    "low rank": np.repeat([2, 0], [3, 45]),
    "single": np.array([3.0]),
}
INVALID_VECTORS = [
    None,
    [],
    [1.0, None, 2.0],
    [1.0, math.nan, 2.0],
    [math.inf, 0.0, 0.0],
    [0.0, 0.0, -math.inf],
    [1.0, 2.0],
]


def create_embeddings_df(spark, vectors):
    rows = [
        (vec_id, None if vector is None else list(vector))
        for vec_id, vector in enumerate(vectors)
    ]
    df = create_docs_df(spark, rows, "vec_id long, embedding array<double>")
    return df.withColumns(
        {name: F.lit("extra") for name in ("vector", "branch", "count")}
    )


def random_orthogonal_matrix(size: int, seed: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))[0]


@pytest.mark.parametrize("name", SPECTRA)
def test_solver_recovers_known_spectrum(name):
    singular_values = SPECTRA[name]
    matrix = (
        random_orthogonal_matrix(len(singular_values), 1)
        * singular_values
        @ random_orthogonal_matrix(len(singular_values), 2)
    )
    diagonal, superdiagonal, right_transform = bidiagonalise(matrix)
    squared_values = squared_singular_values(diagonal, superdiagonal)
    np.testing.assert_allclose(
        np.sqrt(squared_values), singular_values, rtol=0, atol=1e-14
    )
    nonzero_squares = squared_values[singular_values > 0]
    vectors = (
        right_singular_vectors(diagonal, superdiagonal, nonzero_squares)
        @ right_transform.T
    )
    np.testing.assert_allclose(
        vectors @ vectors.T, np.eye(len(nonzero_squares)), atol=1e-13
    )
    np.testing.assert_allclose(
        matrix.T @ matrix @ vectors.T, vectors.T * nonzero_squares, atol=1e-12
    )


def test_tiny_singular_values_keep_their_relative_precision():
    diagonal = 10.0 ** -np.arange(0, 60, 5)
    squared_values = squared_singular_values(diagonal, 0.7 * diagonal[:-1])
    determinant = math.prod(Fraction(entry) ** 2 for entry in diagonal)
    assert float(
        math.prod(map(Fraction, squared_values)) / determinant
    ) == pytest.approx(1, abs=1e-13)


@pytest.mark.parametrize("seed", range(20))
def test_solver_handles_zero_and_repeated_bidiagonal_entries(seed):
    rng = np.random.default_rng(seed)
    diagonal = rng.choice([0.0, 1.0, -1.0, 2.0], 9)
    superdiagonal = rng.choice([0.0, 1.0, 1e-12], 8)
    matrix = np.diag(diagonal) + np.diag(superdiagonal, 1)
    squared_values = squared_singular_values(diagonal, superdiagonal)
    np.testing.assert_allclose(
        np.sqrt(squared_values), np.linalg.svd(matrix)[1], atol=1e-14
    )
    nonzero_squares = squared_values[squared_values > 1e-12]
    vectors = right_singular_vectors(diagonal, superdiagonal, nonzero_squares)
    np.testing.assert_allclose(
        vectors @ vectors.T, np.eye(len(nonzero_squares)), atol=1e-13
    )
    np.testing.assert_allclose(
        matrix.T @ matrix @ vectors.T, vectors.T * nonzero_squares, atol=1e-11
    )


@pytest.mark.parametrize("merge_bytes", [1, 2**26], ids=["deep tree", "one merge"])
def test_fit_matches_numpy_svd_with_large_mean_offset(spark, merge_bytes):
    vectors = (
        np.random.default_rng(3).standard_normal((700, 6))
        * [50, 9, 3, 1, 0.1, 1e-4]
        @ random_orthogonal_matrix(6, 4)
        + 1e6
    )
    embeddings_df = create_embeddings_df(spark, vectors).repartition(9)
    model = fit(embeddings_df, merge_bytes=merge_bytes)
    centred = vectors - vectors[0] - (vectors - vectors[0]).mean(axis=0)
    _, singular_values, directions = np.linalg.svd(centred, full_matrices=False)
    assert model.count == 700
    np.testing.assert_allclose(model.variances, singular_values**2 / 700, rtol=1e-8)
    np.testing.assert_allclose(
        np.abs(model.directions @ directions.T), np.eye(6), atol=1e-9
    )
    assert model.explained.sum() == pytest.approx(1)
    assert identity_error(whiten(embeddings_df, model), model) < 1e-7


def test_invalid_vectors_are_excluded_from_fit_and_whitened_to_null(spark):
    valid_vectors = np.random.default_rng(5).standard_normal((20, 3)).tolist()
    embeddings_df = create_embeddings_df(
        spark, [*valid_vectors, valid_vectors[0], *INVALID_VECTORS]
    ).withColumn("vec_id", F.nullif("vec_id", F.lit(3)))
    model = fit(embeddings_df, components=2)
    covariance = np.cov([*valid_vectors, valid_vectors[0]], rowvar=False, ddof=0)
    np.testing.assert_allclose(model.variances, np.linalg.eigvalsh(covariance)[:0:-1])
    result_df = whiten(embeddings_df, model)
    assert (
        set(result_df.columns)
        == {*embeddings_df.columns, "whitened"}
        >= set(CONFLICTING_COLUMNS)
    )
    whitened = dict(result_df.select("vec_id", "whitened").collect())
    assert whitened[0] == pytest.approx(whitened[20]) and len(whitened[None]) == 2
    assert [whitened[21 + i] for i in range(len(INVALID_VECTORS))] == [None] * len(
        INVALID_VECTORS
    )


def test_equal_variances_whiten_to_identity_covariance(spark):
    embeddings_df = create_embeddings_df(spark, np.vstack([np.eye(5), -np.eye(5)]) + 7)
    model = fit(embeddings_df)
    np.testing.assert_allclose(model.variances, [0.2] * 5)
    assert identity_error(whiten(embeddings_df, model), model) < 1e-12


def test_identity_error_detects_distribution_drift(spark):
    vectors = np.random.default_rng(6).standard_normal((50, 3))
    model = fit(create_embeddings_df(spark, vectors))
    assert identity_error(
        whiten(create_embeddings_df(spark, 2 * vectors), model), model
    ) == pytest.approx(3)


@pytest.mark.parametrize(
    "vectors, components",
    [
        ([], 0),
        (INVALID_VECTORS[:5], 0),
        ([[0.1, 0.2]], 0),
        ([[0.1, 0.7]] * 7, 0),
        ([[0.1, 0.2, 0.3], [0.3, 0.1, 0.9]] * 3, 1),
    ],
    ids=["empty", "unusable", "one row", "copies", "a line"],
)
def test_zero_variance_components_produce_no_rows(spark, tmp_path, vectors, components):
    create_embeddings_df(spark, vectors).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert whitened_embeddings(
        spark, str(tmp_path)
    ).toArrow().num_rows == components * len(vectors)


def test_query_matches_numpy_reference(spark, data_root, tmp_path):
    sample = pq.read_table(data_root / "sf0.01" / "embeddings.parquet").sort_by(
        "vec_id"
    )
    invalid_vectors = [None, [math.nan] * 64, [None] * 64, [3e38] * 64]
    invalid_rows = [
        {"vec_id": -1 - i, "embedding": vector}
        for i, vector in enumerate(invalid_vectors)
    ]
    table = pa.concat_tables(
        [sample, pa.Table.from_pylist(invalid_rows, sample.schema)]
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")
    result_df = whitened_embeddings(spark, str(tmp_path))
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
    ]
    result_table = result_df.toArrow().sort_by(
        [("vec_id", "ascending"), ("component", "ascending")]
    )
    actual = {
        name: result_table[name].to_numpy().reshape(len(sample), 8)
        for name in result_table.column_names
    }

    fixed_point = (
        np.floor(1024 * np.array(sample["embedding"].to_pylist())).astype(np.int64)
        + 100_000
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.cov(fixed_point, rowvar=False, ddof=0)
    )
    expected = (
        (fixed_point - fixed_point.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues)
    )[:, :-9:-1]
    assert (actual["component"] == np.arange(1, 9)).all() and (
        actual["n"] == len(sample)
    ).all()
    assert (
        actual["deviation"].T
        == ((len(sample) * fixed_point - fixed_point.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    np.testing.assert_allclose(
        actual["whitened"],
        expected * np.sign(expected[0] * actual["whitened"][0]),
        atol=1e-9,
    )
    np.testing.assert_allclose(
        actual["explained"][0], eigenvalues[:-9:-1] / eigenvalues.sum()
    )
    assert actual["identity_error"].max() < 1e-12
