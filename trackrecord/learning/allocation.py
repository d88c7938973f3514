"""Portfolio weights estimated from the covariance of model returns.

Each model's return series covers every timestamp in the table, with missing rows filled with 0. Off-diagonal
covariances are multiplied by ``SHRINKAGE``, which keeps every optimisation problem here strictly convex.
"""

import sys
from collections import deque
from collections.abc import Callable, Generator, Iterator, Sequence
from datetime import datetime
from itertools import batched

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackrecord.functions.numbers import sum_or_zero
from trackrecord.functions.times import timestamp_lit
from trackrecord.learning.matrices import SeriesMatrix, centred_block, centred_blocks
from trackrecord.operators.joins import Lookup, join_lookup, salted_join
from trackrecord.operators.keyed import union_all
from trackrecord.operators.series import (
    count_times,
    zero_padded_moments,
    paired_returns,
    select_top_models,
)
from trackrecord.schemas import WEIGHT
from trackrecord.session import create_literal_df
from trackrecord.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHRINKAGE = 0.9

# Portfolios with more cells (children x periods) than this use the distributed solver.
MAX_CELLS_PER_TASK = 20_000_000

RISK_PARITY_SCHEMA = (
    "model_id string, child_id string, weight double, volatility double"
)

_MAX_ITERATIONS = 5000
_LBFGS_HISTORY_SIZE = 30


def minimum_variance_blend(
    returns: DataFrame,
    test_from: datetime,
    benchmark: str,
    top_n: int = 20,
    min_periods: int = 30,
) -> DataFrame:
    """Fit a long-only minimum-variance blend of the ``top_n`` best models on returns before ``test_from``.

    ``test_ret`` is each model's summed return over the test period, and ``contribution`` is its weighted return.
    """
    is_test = F.col("ts") >= timestamp_lit(test_from)
    train_df = returns.where(~is_test)
    num_periods = count_times(train_df)
    moments = materialize(
        zero_padded_moments(train_df, num_periods).where(F.col("model_id") != benchmark)
    )
    models = select_top_models(moments, top_n, min_periods)
    is_selected = F.col("model_id").isin(models)

    moments_by_model = {
        row.model_id: row for row in moments.where(is_selected).collect()
    }
    covariance = np.zeros((len(models), len(models)))
    for a, b, product in (
        paired_returns(train_df, models)
        .groupBy("a", "b")
        .agg(F.expr("sum(x * y)"))
        .collect()
    ):
        covariance[a, b] = covariance[b, a] = product
    means = [moments_by_model[model].mean for model in models]
    covariance = (
        SHRINKAGE
        * (covariance - num_periods * np.outer(means, means))
        / max(num_periods - 1, 1)
    )
    np.fill_diagonal(covariance, [moments_by_model[model].std ** 2 for model in models])

    weights = list(zip(models, _minimum_variance_weights(covariance).tolist()))
    blend = create_literal_df(
        returns.sparkSession, weights, "model_id string, weight double"
    )
    by_model = blend.unionByName(
        returns.where(is_test & is_selected), allowMissingColumns=True
    ).groupBy("model_id")
    return by_model.agg(
        F.max("weight").alias("weight"),
        sum_or_zero("ret").alias("test_ret"),
        (F.max("weight") * sum_or_zero("ret")).alias("contribution"),
    )


def _minimum_variance_weights(covariance: np.ndarray) -> np.ndarray:
    """Minimise ``v'Cv / 2 - sum(v)`` over ``v >= 0`` by coordinate descent, then normalise ``v`` to sum to 1."""
    holdings = np.zeros(len(covariance))
    while True:
        prev_holdings = holdings.copy()
        for index, row in enumerate(covariance):
            holdings[index] = max(
                holdings[index] + (1 - row @ holdings) / row[index], 0
            )
        if not np.abs(holdings - prev_holdings).sum() > 1e-12 * holdings.sum():
            return holdings / holdings.sum()


def risk_parity_weights(
    positions: DataFrame, returns: DataFrame, task_cells: int = MAX_CELLS_PER_TASK
) -> DataFrame:
    """Compute each portfolio's equal-risk-contribution weights and the resulting ``volatility``.

    Children with constant returns are excluded. Portfolios of up to ``task_cells`` cells are solved in parallel,
    each within a single task. Larger ones are solved in batches by the same algorithm, using distributed sums.
    """
    matrix = SeriesMatrix.of(returns, "model_id", "ret")
    width = matrix.width
    eligible_children = zero_padded_moments(returns, width).selectExpr(
        "model_id AS child_id"
    )
    edges = (
        positions.where(F.col("kind") == WEIGHT)
        .selectExpr("model_id", "symbol AS child_id")
        .distinct()
    )
    edges = materialize(edges.join(eligible_children, "child_id", "left_semi"))
    oversized = Lookup(
        edges.groupBy("model_id").count().where(F.col("count") * width > task_cells)
    )
    series = materialize(matrix.rows.withColumnRenamed("model_id", "child_id"))

    def solve_portfolio(pdf: pd.DataFrame) -> pd.DataFrame:
        exposures, stds = _standardise(centred_block(pdf, width))
        [solution] = _solve_batched(
            [""], lambda trials: {"": _dual_terms(exposures, trials[""])}, width
        ).values()
        holdings = _solve_holdings(exposures @ solution) / stds
        # Each child's risk contribution is 1, so the variance before normalisation equals the number of children.
        normalised = {
            "weight": holdings / holdings.sum(),
            "volatility": np.sqrt(len(pdf)) / holdings.sum(),
        }
        return pdf[["model_id", "child_id"]].assign(**normalised)

    small_groups = salted_join(
        oversized.join(edges, ["model_id"], "left_anti"), series, ["child_id"]
    ).groupBy("model_id")
    # Size each batch so that its L-BFGS history uses about as much memory as one task's cells.
    batch_size = task_cells // (2 * _LBFGS_HISTORY_SIZE * max(width, 1)) + 2
    results = [small_groups.applyInPandas(solve_portfolio, RISK_PARITY_SCHEMA)]
    for portfolio_ids in batched(
        (row.model_id for row in oversized.table.toLocalIterator()), batch_size
    ):
        children = salted_join(
            edges.where(F.col("model_id").isin(*portfolio_ids)), series, ["child_id"]
        )
        results.append(_solve_risk_parity_distributed(children, portfolio_ids, width))
    return union_all(results)


def _solve_risk_parity_distributed(
    children: DataFrame, portfolio_ids: Sequence[str], width: int
) -> DataFrame:
    """Solve a batch of portfolios, evaluating the next trial point of all unconverged ones in a single Spark job."""
    children = materialize(children)

    def iter_blocks(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[tuple[str, pd.DataFrame, np.ndarray, np.ndarray]]:
        for pdf, block in centred_blocks(batches, width):
            for model_id, indices in pdf.groupby("model_id").indices.items():
                yield model_id, pdf.iloc[indices], *_standardise(block[indices])

    def sum_dual_terms(trials: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        def compute_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for model_id, _, exposures, _ in iter_blocks(batches):
                values = _dual_terms(exposures, trials[model_id])
                yield pd.DataFrame(
                    {"model_id": model_id, "place": range(width + 1), "value": values}
                )

        pending = children.where(F.col("model_id").isin(*trials))
        cells = pending.mapInPandas(
            compute_terms, "model_id string, place long, value double"
        ).groupBy("model_id", "place")
        sums = (
            cells.agg(F.sum("value").alias("value"))
            .toArrow()
            .to_pandas()
            .sort_values("place")
        )
        return {
            model_id: pdf["value"].to_numpy()
            for model_id, pdf in sums.groupby("model_id")
        }

    solutions = _solve_batched(portfolio_ids, sum_dual_terms, width)

    def compute_holdings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for model_id, pdf, exposures, stds in iter_blocks(batches):
            yield pdf[["model_id", "child_id"]].assign(
                holding=_solve_holdings(exposures @ solutions[model_id]) / stds
            )

    holdings = materialize(
        children.mapInPandas(
            compute_holdings, "model_id string, child_id string, holding double"
        )
    )
    totals = holdings.groupBy("model_id").agg(
        F.sum("holding").alias("total"), F.count("*").alias("children")
    )
    return join_lookup(holdings, totals, ["model_id"]).selectExpr(
        "model_id",
        "child_id",
        "holding / total AS weight",
        "sqrt(children) / total AS volatility",
    )


def _standardise(centred: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the series scaled so that dot products give shrunk correlations, and the original standard deviations."""
    norms = np.linalg.norm(centred, axis=1)
    return centred * (np.sqrt(SHRINKAGE) / norms)[:, None], norms / np.sqrt(
        centred.shape[1] - 1
    )


def _solve_holdings(projection: np.ndarray) -> np.ndarray:
    """Solve ``h * (projection + (1 - SHRINKAGE) * h) = 1`` for ``h > 0``, avoiding catastrophic cancellation."""
    root = np.sqrt(projection**2 + 4 * (1 - SHRINKAGE)) + np.abs(projection)
    return np.where(projection > 0, 2 / root, root / (2 * (1 - SHRINKAGE)))


def _dual_terms(exposures: np.ndarray, series: np.ndarray) -> np.ndarray:
    """Return these children's contribution to the portfolio ``series``, with their objective term appended."""
    holdings = _solve_holdings(exposures @ series)
    objective = np.sum(np.log(holdings) + (1 - SHRINKAGE) * holdings**2 / 2)
    return np.append(holdings @ exposures, objective)


def _solve_batched(
    keys: Sequence[str], sum_dual_terms: Callable[[dict], dict], length: int
) -> dict[str, np.ndarray]:
    """Run one solver per portfolio. ``sum_dual_terms`` evaluates ``_dual_terms`` for all trial points in one call."""
    solvers = {key: _minimise_dual_lbfgs(length) for key in keys}
    solutions = {}
    trials = {key: next(solver) for key, solver in solvers.items()}
    while trials:
        for key, terms in sum_dual_terms(dict(trials)).items():
            try:
                trials[key] = solvers[key].send(terms)
            except StopIteration as stop:
                solutions[key] = stop.value
                del trials[key]
    return solutions


def _minimise_dual_lbfgs(length: int) -> Generator[np.ndarray, np.ndarray, np.ndarray]:
    """Find the risk parity portfolio's series by running L-BFGS on the dual of Spinu's (2013) convex problem.

    Given that series, each child's holding can be solved independently, so no covariance matrix is built. There
    is one variable per period, and the children contribute only through sums. This generator yields each trial
    series and receives its summed dual terms via ``send``.
    """

    def evaluate(
        series: np.ndarray,
    ) -> Generator[np.ndarray, np.ndarray, tuple[float, np.ndarray]]:
        terms = yield series
        return series @ series / 2 + terms[-1], series - terms[:-1]

    series = np.zeros(length)
    objective, gradient = yield from evaluate(series)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        if np.linalg.norm(step) <= 1e-13 * (1 + np.linalg.norm(series)):
            return series
        while True:
            next_objective, next_gradient = yield from evaluate(series + step)
            # Armijo condition with a tolerance: near the minimum, rounding error exceeds the change in the objective.
            if not next_objective > objective + 1e-4 * (step @ gradient) + 1e-13 * (
                1 + abs(objective)
            ):
                break
            step /= 4
        history.append((step, next_gradient - gradient))
        series, objective, gradient = series + step, next_objective, next_gradient
    raise ArithmeticError(f"Risk parity was not reached in {_MAX_ITERATIONS} steps")


def _apply_inverse_hessian(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion over the history of (step, gradient difference) pairs."""
    if not history:
        return gradient / np.sqrt(1 + np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
