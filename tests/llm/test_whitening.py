import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.embeddings import (
    INVALID_VECTORS,
    write_embeddings,
    make_edge_case_embeddings,
    load_valid_embeddings,
)
from wherewhen.llm.eigenpairs import JacobiDavidson, minres
from wherewhen.llm.queries import whitened_embeddings
from wherewhen.llm.vectors import Vectors
from wherewhen.llm.whitening import fit_whitening, identity_error, whitened
from wherewhen.runtime import create_local_dataframe

SPECTRA = {
    "crowded": np.linspace(1.1, 1, 300),
    "steep": 0.1 ** np.arange(40.0),
    "repeated": np.array([5.0] * 3 + [2.0] * 20 + [1.0] * 60),
    "nearly repeated": np.append(3 + 1e-9 * np.arange(6), np.linspace(2.9, 0, 94)),
    "of rank two": np.array([7.0, 1.0] + [0.0] * 70),
    "zero": np.zeros(30),
    "smaller than wanted": np.array([2.0, 1.0]),
}


def make_symmetric_matrix(eigenvalues, seed=0):
    rotation, _ = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(len(eigenvalues),) * 2)
    )
    return rotation * eigenvalues @ rotation.T


def test_minres_minimizes_residual_over_krylov_subspace():
    matrix = make_symmetric_matrix(np.linspace(-2, 3, 30))
    shifts = np.array([0.0, 1.3, -4.0])
    rhs_block = np.random.default_rng(1).normal(size=(30, 3)) * [1, 1, 0]
    solutions = minres(
        lambda block: matrix @ block - block * shifts, rhs_block, steps=5
    )
    for shift, rhs, solution in zip(shifts, rhs_block.T, solutions.T):
        shifted = matrix - shift * np.eye(30)
        krylov = np.column_stack(
            [np.linalg.matrix_power(shifted, power) @ rhs for power in range(5)]
        )
        assert solution == pytest.approx(
            krylov @ np.linalg.lstsq(shifted @ krylov, rhs)[0], abs=1e-10
        )


@pytest.mark.parametrize("spectrum", SPECTRA)
def test_eigenpairs_reach_double_precision(spectrum):
    matrix = make_symmetric_matrix(SPECTRA[spectrum])
    block_widths = []

    def matmul(block):
        block_widths.append(block.shape[1])
        return matrix @ block

    eigenvalues, eigenvectors, _ = JacobiDavidson().solve(matmul, len(matrix), 4)
    assert eigenvalues == pytest.approx(np.sort(SPECTRA[spectrum])[::-1][:4], abs=1e-13)
    assert (
        np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max()
        <= 3e-14 * eigenvalues[0]
    )
    assert eigenvectors.T @ eigenvectors == pytest.approx(
        np.eye(len(eigenvalues)), abs=1e-13
    )
    assert 0 < min(block_widths) <= max(block_widths) <= 12


def test_solver_raises_if_not_converged_within_max_iterations():
    with pytest.raises(ArithmeticError, match="converge"):
        JacobiDavidson(max_iterations=2).solve(
            make_symmetric_matrix(SPECTRA["crowded"]).dot, 300, 4
        )


def assert_matches_dense_decomposition(spark, data_dir):
    ids, vectors, _ = load_valid_embeddings(data_dir, 256)
    distinct = np.unique(vectors, axis=0)
    eigenvalues, eigenvectors = (
        array[..., ::-1] for array in np.linalg.eigh(np.cov(distinct.T, bias=True))
    )
    eigenvectors = eigenvectors * np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), range(len(eigenvalues))]
    )
    coordinates = (
        (vectors - distinct.mean(axis=0))
        @ eigenvectors[:, :4]
        / np.sqrt(eigenvalues[:4])
    )
    deviations = (
        np.square(len(distinct) * vectors - distinct.sum(axis=0)).sum(axis=1).tolist()
    )
    expected = sorted(
        (
            str(vec_id),
            deviation,
            i + 1,
            len(distinct),
            projection[i],
            eigenvalues[i] / eigenvalues.sum(),
        )
        for vec_id, deviation, projection in zip(ids, deviations, coordinates)
        for i in range(4)
    )
    rows = whitened_embeddings(spark, data_dir).collect()
    actual = sorted(
        (
            str(row.vec_id),
            row.deviation,
            row.component,
            row.n,
            row.whitened,
            row.explained,
        )
        for row in rows
    )
    assert [record[:4] for record in actual] == [record[:4] for record in expected]
    np.testing.assert_allclose(
        [record[4:] for record in actual],
        [record[4:] for record in expected],
        rtol=0,
        atol=1e-10,
    )
    assert (
        len({row.identity_error for row in rows}) == 1
        and rows[0].identity_error < 1e-12
    )


def test_sample_embeddings_match_dense_decomposition(spark, small_dir):
    assert_matches_dense_decomposition(spark, small_dir)


def test_edge_case_rows_match_dense_decomposition(spark, tmp_path):
    assert_matches_dense_decomposition(
        spark, write_embeddings(tmp_path, make_edge_case_embeddings())
    )


@pytest.mark.parametrize(
    "vectors",
    [[], INVALID_VECTORS, [[]], [[0.1, 0.7]] * 9],
    ids=["none", "unusable", "empty", "one"],
)
def test_vectors_without_variance_have_no_components(spark, tmp_path, vectors):
    assert (
        whitened_embeddings(
            spark, write_embeddings(tmp_path, list(enumerate(vectors)))
        ).collect()
        == []
    )


def test_two_distant_vectors_have_one_component_and_null_deviation_on_overflow(
    spark, tmp_path
):
    rows = sorted(
        whitened_embeddings(
            spark, write_embeddings(tmp_path, [(1, [0, 1, 2]), (2, [1e9, 1, 3])])
        ).collect()
    )
    assert [row[:4] for row in rows] == [(1, 1, 2, None), (2, 1, 2, None)]
    assert [row.whitened for row in rows] == pytest.approx([-1, 1]) and rows[
        0
    ].explained == pytest.approx(1)


def test_whitens_float_vectors_with_large_mean_and_transforms_unseen_rows(
    spark, monkeypatch
):
    monkeypatch.setattr("wherewhen.llm.vectors.FEWEST_TASK_ENTRIES", 500)
    monkeypatch.setattr("wherewhen.llm.vectors.BLOCK_ENTRIES", 100)
    points = 1e8 + np.random.default_rng(2).normal(
        size=(400, 6)
    ) @ make_symmetric_matrix(np.arange(1.0, 7))
    vectors = Vectors.of(
        create_local_dataframe(spark, zip(points.tolist()), "x array<double>"),
        F.col("x"),
    )
    model = fit_whitening(vectors, components=6)
    assert model.variances == pytest.approx(
        np.linalg.eigvalsh(np.cov(points.T, bias=True))[::-1], rel=1e-9
    )
    assert identity_error(vectors, model) < 1e-9
    assert identity_error(
        vectors, model._replace(variances=model.variances / 2)
    ) == pytest.approx(1)

    unseen_df = create_local_dataframe(
        spark, zip([model.mean.tolist(), *INVALID_VECTORS]), "x array<double>"
    )
    assert [
        row[0] for row in unseen_df.select(whitened(F.col("x"), model)).collect()
    ] == [[0] * 6] + [None] * 5
