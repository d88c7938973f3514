"""PCA whitening: project embeddings onto their principal components and scale each component to unit variance.

Tasks reduce batches of centred rows to triangular QR factors, which a tree reduction merges into one. Only that d x d
factor, for vectors of length d, is collected to the driver, where ``bidiagonal`` finds its singular values and vectors.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackrecord.llm.batches import Batches, to_list_array, map_partitions
from trackrecord.llm.bidiagonal import (
    EPSILON,
    bidiagonalise,
    right_singular_vectors,
    squared_singular_values,
)

# Approximate limit on the total size of the factors that one task merges in memory.
MERGE_BYTES = 64 * 1024 * 1024

_FACTOR_SCHEMA = "branch long, count long, numbers binary"


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted whitening transform.

    ``variances`` holds population variances (divisor ``count``) in descending order. ``directions`` has the matching
    principal components as unit-length rows.
    """

    count: int
    mean: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def accepts(self, vector: Column) -> Column:
        """Check that a vector has the fitted length and contains only finite values."""
        return _is_valid_vector(vector) & (F.size(vector) == len(self.mean))


def fit(
    embeddings: DataFrame,
    column: str = "embedding",
    components: int | None = None,
    dimensions: int | None = None,
    merge_bytes: int = MERGE_BYTES,
) -> WhiteningModel:
    """Fit up to ``components`` principal components, by default all, on the valid vectors of length ``dimensions``.

    ``dimensions`` defaults to the most common length, with ties going to the larger. Vectors that are null, empty, of
    another length or contain a null, NaN or infinity are skipped. Duplicate rows each count, and other columns are
    ignored. Components whose variance is within rounding error of 0 are dropped, so an empty table, a single row or
    identical rows yield none. Components with equal variance get an arbitrary orthogonal basis. Signs are chosen so
    that each component's largest-magnitude entry is positive.
    """
    vectors = _valid_vectors(embeddings, column)
    dimensions = dimensions or _most_common_length(vectors)
    factor = _tree_reduce_factor(vectors, dimensions, merge_bytes)
    if not factor.triangle.any():
        return WhiteningModel(
            factor.count, factor.mean, np.zeros(0), np.zeros((0, dimensions)), 0.0
        )
    scale = np.abs(factor.triangle).max()
    diagonal, superdiagonal, rotation = bidiagonalise(factor.triangle / scale)
    eigenvalues = squared_singular_values(diagonal, superdiagonal)
    variances = eigenvalues * (scale**2 / factor.count)
    tolerance = (
        dimensions * EPSILON * (math.sqrt(variances[0]) + np.abs(factor.mean).max())
    )
    top_indices = np.flatnonzero(np.sqrt(variances) > tolerance)[:components]
    directions = (
        right_singular_vectors(diagonal, superdiagonal, eigenvalues[top_indices])
        @ rotation.T
    )
    directions *= np.sign(
        np.take_along_axis(
            directions, np.abs(directions).argmax(axis=1, keepdims=True), axis=1
        )
    )
    return WhiteningModel(
        factor.count,
        factor.mean,
        variances[top_indices],
        directions,
        float(variances.sum()),
    )


def whiten(
    embeddings: DataFrame,
    model: WhiteningModel,
    column: str = "embedding",
    output_column: str = "whitened",
) -> DataFrame:
    """Add each row's whitened vector: its centred projection onto the model's components, in standard deviations.

    The result goes in ``output_column``, replacing any column of that name. It is null for vectors that ``fit`` would
    skip. Other columns and duplicate rows pass through, and an empty table stays empty. Does not shuffle.
    """
    whitening_matrix = model.directions.T / np.sqrt(model.variances)
    broadcast_params = embeddings.sparkSession.sparkContext.broadcast(
        (model.mean, whitening_matrix)
    )

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        mean, basis = broadcast_params.value
        is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
        projected = (
            vectors.flatten().to_numpy().reshape(is_valid.sum(), len(mean)) - mean
        ) @ basis
        sizes = np.full(len(projected), basis.shape[1])
        return to_list_array(projected.ravel(), sizes).take(
            pa.array(np.cumsum(is_valid) - 1, mask=~is_valid)
        )

    vector = embeddings[column].cast("array<double>")
    return embeddings.withColumn(
        output_column, project(F.when(model.accepts(vector), vector))
    )


def identity_error(
    whitened: DataFrame, model: WhiteningModel, column: str = "whitened"
) -> float:
    """Return the maximum absolute difference between the covariance of ``whitened`` and the identity matrix.

    On the training data this is rounding error; on other data it measures drift. Returns 0 if there are no rows.
    """
    num_components = len(model.variances)
    factor = _tree_reduce_factor(
        _valid_vectors(whitened, column), num_components, MERGE_BYTES
    )
    if not factor.count:
        return 0.0
    return float(
        np.abs(
            factor.triangle.T @ factor.triangle / factor.count - np.eye(num_components)
        ).max()
    )


@dataclass(frozen=True)
class _Factor:
    """A mergeable summary of rows, where ``triangle`` is the R factor of the QR decomposition of the centred rows.

    The mean is stored as a reference row, ``origin``, plus an offset, ``centre``. Storing them separately avoids
    losing precision when the rows are far from zero.
    """

    count: int
    origin: np.ndarray
    centre: np.ndarray
    triangle: np.ndarray

    @classmethod
    def of_rows(cls, rows: np.ndarray) -> "_Factor":
        offsets = rows - rows[0]
        centre = offsets.mean(axis=0)
        return cls(len(rows), rows[0].copy(), centre, _qr_r_factor(offsets - centre))

    @classmethod
    def merged(cls, parts: Sequence["_Factor"]) -> "_Factor":
        """Merge partial factors. Each contributes its R factor and a row for its mean's offset from the overall mean."""
        counts = np.array([part.count for part in parts])
        origin = parts[0].origin
        offsets = np.array([part.origin - origin + part.centre for part in parts])
        centre = counts @ offsets / counts.sum()
        stacked = np.vstack(
            [
                *(part.triangle for part in parts),
                np.sqrt(counts)[:, None] * (offsets - centre),
            ]
        )
        return cls(int(counts.sum()), origin, centre, _qr_r_factor(stacked))

    @classmethod
    def unpacked(cls, count: int, data: bytes, dimensions: int) -> "_Factor":
        rows = np.frombuffer(data).reshape(dimensions + 2, dimensions)
        return cls(count, rows[0], rows[1], rows[2:])

    def packed(self, branch: int) -> tuple:
        return (
            [branch],
            [self.count],
            [np.vstack([self.origin, self.centre, self.triangle]).tobytes()],
        )

    @property
    def mean(self) -> np.ndarray:
        return self.origin + self.centre


def _tree_reduce_factor(
    vectors: DataFrame, dimensions: int, merge_bytes: int
) -> _Factor:
    """Tree-reduce all vectors of length ``dimensions`` to a single factor.

    Each partition is a branch, and each level of the tree merges adjacent branches.
    """

    def factorise_partition(batches: Batches) -> Iterator[tuple]:
        acc = []
        for batch in batches:
            batch_factor = _Factor.of_rows(
                batch["vector"].flatten().to_numpy().reshape(-1, dimensions)
            )
            acc, branch = [_Factor.merged([*acc, batch_factor])], batch["branch"][
                0
            ].as_py()
        yield from (factor.packed(branch) for factor in acc)

    def merge_factors(batches: Batches) -> Iterator[tuple]:
        rows = [tuple(row.values()) for batch in batches for row in batch.to_pylist()]
        if rows:
            yield _Factor.merged(
                [_Factor.unpacked(*row[1:], dimensions) for row in rows]
            ).packed(rows[0][0])

    matching = vectors.filter(F.size("vector") == dimensions).withColumn(
        "branch", F.spark_partition_id()
    )
    factors = map_partitions(matching, factorise_partition, _FACTOR_SCHEMA)
    num_branches = matching.rdd.getNumPartitions()
    fan_in = max(2, merge_bytes // max(8 * dimensions**2, 1024))
    while num_branches > 1:
        num_branches = math.ceil(num_branches / fan_in)
        regrouped = factors.withColumn("branch", F.expr(f"branch div {fan_in}"))
        factors = map_partitions(
            regrouped.repartitionById(num_branches, F.col("branch").cast("int")),
            merge_factors,
            _FACTOR_SCHEMA,
        )
    (root,) = factors.drop("branch").collect() or [
        (0, bytes(8 * (dimensions + 2) * dimensions))
    ]
    return _Factor.unpacked(*root, dimensions)


def _is_valid_vector(vector: Column) -> Column:
    # Spark orders NaN above infinity. Without a match, array_contains is null if and only if an element is null.
    is_finite = (F.array_min(vector) > -math.inf) & (F.array_max(vector) < math.inf)
    return F.coalesce(
        is_finite & ~F.array_contains(vector.cast("array<double>"), math.inf),
        F.lit(False),
    )


def _valid_vectors(embeddings: DataFrame, column: str) -> DataFrame:
    vectors = embeddings.select(
        embeddings[column].cast("array<double>").alias("vector")
    )
    return vectors.filter(_is_valid_vector(F.col("vector")))


def _most_common_length(vectors: DataFrame) -> int:
    length_counts = vectors.groupBy(F.size("vector").alias("length")).count()
    return (
        length_counts.agg(F.max(F.struct("count", "length"))["length"]).first()[0] or 0
    )


def _qr_r_factor(rows: np.ndarray) -> np.ndarray:
    """Return the R factor of the QR decomposition of ``rows``, zero-padded to a square matrix."""
    upper = np.linalg.qr(rows, mode="r")
    return np.pad(upper, ((0, rows.shape[1] - len(upper)), (0, 0)))
