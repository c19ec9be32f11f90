"""Tests for rank-one eigen-updates and whitening on synthetic data, against a dense eigensolver."""

import numpy as np
import pytest

from tests.builders import by
from tests.llm.corpus import embeddings, read_sample_table
from vacancylake.llm import queries
from vacancylake.llm.spectra import Spectrum, solve_secular_equation
from vacancylake.llm.whitening import fit_whitening, identity_error, whiten

MATRIX_GENERATORS = {
    "plain": lambda rng: rng.normal(size=(80, 12)),
    "few rows": lambda rng: rng.normal(size=(4, 12)),
    "one dimension": lambda rng: rng.normal(size=(9, 1)),
    "graded": lambda rng: rng.normal(size=(80, 12)) * 10.0 ** np.arange(-9, 3),
    "far from zero": lambda rng: rng.integers(2, size=(80, 12)) + 1e5,
    "on a line": lambda rng: 1e40 * np.outer(rng.normal(size=30), rng.normal(size=12)),
    "tied": lambda rng: np.vstack([np.eye(12), -np.eye(12)]),
    "nearly tied": lambda rng: np.vstack([np.eye(12), -np.eye(12)])
    + 1e-13 * rng.random((24, 12)),
}


@pytest.mark.parametrize("shape", MATRIX_GENERATORS)
def test_updated_and_merged_spectra_reconstruct_scatter_matrix(shape):
    rows = MATRIX_GENERATORS[shape](np.random.default_rng(1))
    first, second, third = np.array_split(rows, 3)
    empty = Spectrum.empty(rows.shape[1])
    spectrum = empty.with_rows(first).with_rows(second).merged(empty.with_rows(third))
    scatter = np.atleast_2d(np.cov(rows.T, bias=True)) * len(rows)
    reconstructed = spectrum.vectors * spectrum.values @ spectrum.vectors.T
    assert np.abs(reconstructed - scatter).max() < 1e-10 * scatter.max()
    assert (
        np.abs(spectrum.vectors.T @ spectrum.vectors - np.eye(len(scatter))).max()
        < 1e-13
    )
    assert spectrum.count == len(rows) and (np.diff(spectrum.values) >= 0).all()


def test_secular_equation_roots_match_updated_eigenvalues():
    poles = np.array([0, 1e-9, 0.3, 1])
    update_vector = np.array([1e-7, 0.5, 1e-3, 0.2])
    expected = np.linalg.eigvalsh(
        np.diag(poles) + np.outer(update_vector, update_vector)
    )
    assert solve_secular_equation(poles, update_vector**2)[0] == pytest.approx(
        expected, abs=1e-14
    )


def test_whitening_query_matches_dense_solution(spark, sample_dir):
    table = read_sample_table(sample_dir, "embeddings", "vec_id")
    quantized = np.floor(
        1024 * np.array([table[key]["embedding"] for key in sorted(table)])
    )
    quantized = quantized.astype(np.int64) + 100_000
    variances, eigenvectors = np.linalg.eigh(np.cov(quantized.T, bias=True))
    expected = (
        (quantized - quantized.mean(axis=0)) @ eigenvectors / np.sqrt(variances)
    )[:, :-9:-1]

    result = (
        queries.whitening(spark, sample_dir).orderBy("vec_id", "component").toArrow()
    )
    actual = {
        name: result[name].to_numpy().reshape(-1, 8) for name in result.column_names
    }
    signs = np.sign((actual["whitened"] * expected).sum(axis=0))
    assert np.abs(actual["whitened"] * signs - expected).max() < 1e-8
    assert (
        actual["deviation"].T
        == ((len(quantized) * quantized - quantized.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert np.allclose(
        actual["explained"], variances[:-9:-1] / variances.sum(), rtol=1e-10, atol=0
    )
    assert (actual["n"] == len(quantized)).all() and (
        actual["component"] == np.arange(1, 9)
    ).all()
    assert actual["identity_error"].max() < 1e-12


def test_whitening_handles_invalid_rows_and_mixed_dimensions_across_partitions(spark):
    rng = np.random.default_rng(2)
    high_dim = rng.normal(size=(60, 20)).astype("f4")
    low_dim = [[0.0, 0.0], [1.0, 1.0], [1.0, 1.0]]
    invalid_vectors = [None, [], [None, 1.0], [np.nan, 1.0], [np.inf] * 20]
    rows = enumerate([*high_dim, *low_dim, [5.0] * 3, *invalid_vectors])
    vectors_df = embeddings(spark, rows, "whitened", "value", "place").repartition(
        19, "vec_id"
    )
    models = fit_whitening(vectors_df, components=3)
    assert {
        dim: (model.count, len(model.variances)) for dim, model in models.items()
    } == {
        20: (60, 3),
        2: (3, 1),
        3: (1, 0),
    }
    expected = np.linalg.eigvalsh(np.cov(high_dim.T, bias=True))[:-4:-1]
    assert models[20].variances == pytest.approx(expected, rel=1e-12)
    assert identity_error(vectors_df, models) < 1e-12

    actual = by(whiten(vectors_df, models), "vec_id")
    assert actual[60].whitened + actual[61].whitened == pytest.approx(
        [-(2**0.5), 0.5**0.5]
    )
    assert [actual[key].whitened for key in range(63, 69)] == [[], *[None] * 5]
    assert actual[0].value == "extra"


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [
        ([], []),
        ([[0.5, 0.5], [0.5, 0.5], None, []], []),
        (
            [[0.0], [1.0], [np.nan], [None], [3e38]],
            [(0, 2, 1024**2, -1), (1, 2, 1024**2, 1)],
        ),
        ([[0.0], [2.0**40]], [(0, 2, None, -1), (1, 2, None, 1)]),
    ],
)
def test_whitening_query_handles_degenerate_input(spark, tmp_path, vectors, expected):
    embeddings(spark, enumerate(vectors), "n").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    result = queries.whitening(spark, str(tmp_path)).orderBy("vec_id").collect()
    actual = [
        (row.vec_id, row.n, row.deviation, round(row.whitened, 9)) for row in result
    ]
    assert actual == expected
