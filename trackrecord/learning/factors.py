"""Statistical risk factors: the principal components of daily stock returns."""

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from trackrecord.functions.numbers import simple_return
from trackrecord.learning.matrices import SeriesMatrix, centred_blocks
from trackrecord.operators.bars import deduplicate_bars
from trackrecord.session import create_literal_df
from trackrecord.sources.scratch import materialize

LOADINGS_SCHEMA = "symbol string, component int, loading double, variance_share double"

# Number of basis vectors in the subspace iteration. Histories of at most this many days converge in one pass.
SUBSPACE_DIM = 256

_MAX_ITERATIONS = 200
_CONVERGENCE_TOLERANCE = 1e-9
_VARIANCE_TOLERANCE = 1e-12


def market_factors(
    raw_bars: DataFrame, num_components: int = 3, subspace: int = SUBSPACE_DIM
) -> DataFrame:
    """Compute each symbol's ``loading`` on the top principal components of open-to-close returns, filling gaps with 0.

    Symbols far outnumber days, so the components are computed as time series and the loadings are obtained by
    projection. This avoids building a symbol-by-symbol matrix. Zero-variance components are dropped.
    """
    bars = deduplicate_bars(raw_bars).where("op > 0 AND cl > 0")
    returns = materialize(
        bars.select("symbol", "ts", simple_return("op", "cl").alias("ret")).dropna()
    )
    matrix = SeriesMatrix.of(returns, "symbol", "ret")
    if matrix.width == 0:
        return create_literal_df(raw_bars.sparkSession, [], LOADINGS_SCHEMA)
    matrix = replace(matrix, rows=materialize(matrix.rows))
    projection, variance_ratios = _compute_principal_components(
        matrix, num_components, max(subspace, num_components)
    )
    width = matrix.width

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf, block in centred_blocks(batches, width):
            for index, (loadings, ratio) in enumerate(
                zip((block @ projection).T, variance_ratios), start=1
            ):
                yield pdf[["symbol"]].assign(
                    component=index, loading=loadings, variance_share=ratio
                )

    return matrix.rows.mapInPandas(project, LOADINGS_SCHEMA)


def _compute_principal_components(
    matrix: SeriesMatrix, num_components: int, subspace: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the projection from centred series to loadings, and the explained variance ratios, by subspace iteration."""
    product = np.random.default_rng(0).standard_normal(
        (matrix.width, min(subspace, matrix.width))
    )
    for _ in range(_MAX_ITERATIONS):
        basis = np.linalg.qr(product).Q
        sums = matrix.sum_over_blocks(
            lambda block, basis=basis: np.column_stack(
                [block.T @ (block @ basis), block.sum(0), (block**2).sum(0)]
            )
        )
        product = sums[:, :-2]
        column_sums = sums[:, -2]
        total_variance = sums[:, -1].sum()
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
        top_indices = np.flatnonzero(
            eigenvalues > _VARIANCE_TOLERANCE * total_variance
        )[::-1][:num_components]
        eigenvalues = eigenvalues[top_indices]
        series = basis @ eigenvectors[:, top_indices]
        residuals = np.linalg.norm(
            product @ eigenvectors[:, top_indices] - series * eigenvalues, axis=0
        )
        if np.all(residuals <= _CONVERGENCE_TOLERANCE * eigenvalues.max(initial=0)):
            # Choose each component's sign so that its loadings have a non-negative sum.
            return (
                series
                * np.where(column_sums @ series < 0, -1, 1)
                / np.sqrt(eigenvalues),
                eigenvalues / total_variance,
            )
    raise ArithmeticError(
        f"The components did not settle in {_MAX_ITERATIONS} passes; use a larger subspace"
    )
