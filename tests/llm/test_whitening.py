from __future__ import annotations

import math
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm import eigen, reports
from tallyhouse.llm.whitening import Moments, fit_whitener, identity_error
from tallyhouse.sources.tables import table_path
from tests.llm.corpora import read_sample_rows
from tests.support import create_dataframe, to_sorted_tuples

INVALID_VECTORS = [
    None,
    [],
    [1.0, None, 2.0],
    [math.nan, 0.0, 0.0],
    [0.0, -math.inf, 0.0],
    [1.0, 2.0],
    [1.0, 2.0, 3.0, 4.0],
]
SPECTRA = {
    "apart": np.arange(1.0, 41),
    "graded": np.logspace(0, -13, 40),
    "closer than float32 tells": np.r_[
        1 + 1e-9 * np.arange(10), 2 + 1e-7 * np.arange(10), 3, 4
    ],
    "clusters within clusters": np.r_[
        1 + 1e-7 * np.repeat(np.arange(4), 3) + 1e-12 * np.arange(12), 0, 5
    ],
    "repeated": np.repeat([0.0, 1, 7], 9),
    "all equal": np.ones(12),
    "beyond float32's range": np.arange(1.0, 9) * 1e100,
    "single": np.array([3.0]),
}


def make_matrix_with_spectrum(
    eigenvalues: np.ndarray, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    eigenvectors = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(len(eigenvalues), len(eigenvalues)))
    ).Q
    matrix = eigenvectors * eigenvalues @ eigenvectors.T
    return (matrix + matrix.T) / 2, eigenvectors


def make_vectors_df(spark, vectors: list, element_type: str = "double"):
    df = create_dataframe(
        spark, enumerate(vectors), f"vec_id bigint, embedding array<{element_type}>"
    ).repartition(3)
    return df.withColumns(
        dict.fromkeys(
            ("vector", "x", "size", "place", "cell", "components", "n"), lit("extra")
        )
    )


def run_whitening_report(spark, tmp_path, vectors: list) -> list[tuple]:
    make_vectors_df(spark, vectors, "float").write.parquet(
        table_path(str(tmp_path), "embeddings")
    )
    return to_sorted_tuples(reports.whitened_embeddings(spark, str(tmp_path)))


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_reach_double_precision(name):
    for seed in range(20):
        matrix, _ = make_matrix_with_spectrum(SPECTRA[name], seed)
        eigenvalues, eigenvectors = eigen.eigenpairs(matrix)
        tolerance = 1e-13 * SPECTRA[name].max()
        assert np.abs(eigenvalues - np.sort(SPECTRA[name])[::-1]).max() < tolerance
        assert (
            np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max() < tolerance
        )
        assert (
            np.abs(eigenvectors.T @ eigenvectors - np.eye(len(eigenvalues))).max()
            < 1e-13
        )


def test_refinement_resolves_eigenvalue_gaps_below_float32_precision():
    matrix, eigenvectors = make_matrix_with_spectrum(
        SPECTRA["closer than float32 tells"]
    )
    unrefined = np.linalg.eigh(matrix.astype(np.float32)).eigenvectors
    assert np.abs(np.diag(eigenvectors.T @ unrefined)).min() < 0.5
    with patch.object(np.linalg, "eigh", wraps=np.linalg.eigh) as eigh_spy:
        refined = eigen.eigenpairs(matrix)[1][:, ::-1]
    assert (
        np.abs(np.abs(eigenvectors.T @ refined) - np.eye(len(eigenvectors))).max()
        < 1e-5
    )
    assert eigh_spy.call_count > 1 and {
        call.args[0].dtype.name for call in eigh_spy.call_args_list
    } == {"float32"}


def test_whitening_matches_numpy_with_large_mean_offset(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(200, 3)) @ rng.normal(size=(3, 3)) + 1e8
    points = np.r_[points, points[:70]]
    vectors_df = make_vectors_df(spark, [*points.tolist(), *INVALID_VECTORS])
    whitener = fit_whitener(vectors_df, "embedding", 2)
    whitened_df = vectors_df.select(
        "vec_id", whitener.whiten("embedding").alias("white")
    )
    actual = [row[1] for row in to_sorted_tuples(whitened_df)]

    variances, eigenvectors = (
        part[..., :0:-1] for part in np.linalg.eigh(np.cov(points.T, bias=True))
    )
    expected = (points - points.mean(axis=0)) @ eigenvectors / np.sqrt(variances)
    assert actual[len(points) :] == [None] * len(INVALID_VECTORS)
    assert np.allclose(
        actual[: len(points)] * np.sign(expected[0] * actual[0]), expected, atol=1e-6
    )
    assert np.allclose(
        whitener.explained, variances / points.var(axis=0).sum(), rtol=1e-9
    )
    assert (
        identity_error(whitened_df, "white")
        < 1e-9
        < 0.1
        < identity_error(vectors_df, "embedding")
    )


def test_integer_sums_are_exact_beyond_int64_range(spark):
    moments = Moments.of(
        make_vectors_df(spark, [[2**62 + 1, -1]] * 5, "bigint"), "embedding"
    )
    assert (moments.n_vectors, moments.sums) == (5, [5 * 2**62 + 5, -5])


@pytest.mark.parametrize(
    ("listed", "n_components"),
    [
        ([], 0),
        ([None, []], 0),
        ([[0.1, 0.7]] * 3, 0),
        ([[0.1 * n, 0.3 * n, 1.0] for n in range(7)], 1),
        ([[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]], 2),
    ],
    ids=["no rows", "no vectors", "one vector", "on a line", "equal variances"],
)
def test_drops_zero_variance_components(spark, tmp_path, listed, n_components):
    assert (
        len(fit_whitener(make_vectors_df(spark, listed), "embedding").variances)
        == n_components
    )
    if n_components != 1:
        actual = run_whitening_report(spark, tmp_path, listed)
        assert len(actual) == len(listed) * n_components and all(
            row[-1] < 1e-12 for row in actual
        )


def test_report_returns_null_on_deviation_overflow_and_drops_invalid_rows(
    spark, tmp_path
):
    actual = run_whitening_report(
        spark, tmp_path, [[-2e6], [0.0], [2e6], [3e38], [math.nan], [None], None]
    )
    assert [row[:4] for row in actual] == [
        (0, 1, 3, None),
        (1, 1, 3, 0),
        (2, 1, 3, None),
    ]
    assert [row[4] for row in actual] == pytest.approx([-(1.5**0.5), 0, 1.5**0.5])


def test_report_matches_exact_arithmetic(spark, medium_dir):
    rows = sorted(
        (row["vec_id"], row["embedding"])
        for row in read_sample_rows(medium_dir, "embeddings")
    )
    quantized = np.array(
        [[math.floor(1024 * entry) + 100_000 for entry in vector] for _, vector in rows]
    )
    n = len(quantized)
    scaled_deviations = n * quantized - quantized.sum(axis=0)
    covariance = scaled_deviations.T @ scaled_deviations / n**3
    variances, eigenvectors = (part[..., :-9:-1] for part in np.linalg.eigh(covariance))

    actual = to_sorted_tuples(reports.whitened_embeddings(spark, medium_dir))
    exact_rows = [
        (row[0], component, n, int(dev @ dev))
        for row, dev in zip(rows, scaled_deviations)
        for component in range(1, 9)
    ]
    assert [row[:4] for row in actual] == exact_rows
    whitened, explained, errors = np.array([row[4:] for row in actual]).T.reshape(
        3, n, 8
    )
    expected = scaled_deviations / n @ eigenvectors / np.sqrt(variances)
    assert (
        np.abs(whitened * np.sign(whitened[0] * expected[0]) - expected).max() < 1e-10
    )
    assert np.allclose(explained, variances / np.trace(covariance), rtol=1e-12)
    assert len(np.unique(errors)) == 1 and errors.max() < 1e-12
