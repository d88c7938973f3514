"""Singular values and right singular vectors of the small triangular factor computed during whitening.

Forming the covariance matrix from the factor would lose any variance below 1e-16 of the largest, so these routines
avoid it. See Fernando and Parlett, "Accurate singular values and differential qd algorithms" (1994), and Dhillon
and Parlett, "Orthogonal eigenvectors and relative gaps" (2004).
"""

import numpy as np

EPSILON = float(np.finfo(np.float64).eps)

# A vector that retains less than this fraction of its norm after orthogonalisation indicates a repeated value.
_MIN_ORTHOGONAL_FRACTION = 0.99
_INVERSE_ITERATIONS = 3


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factor a square ``matrix`` as ``U @ B @ V.T`` using Householder reflections.

    Returns the diagonal of ``B``, its superdiagonal, and ``V``.
    """
    reduced = matrix.astype(np.float64)
    size = len(matrix)
    right = np.eye(size)
    for step in range(size - 1):
        reflector = _householder_vector(reduced[step:, step])
        reduced[step:, step:] -= np.outer(
            reflector, 2 * reflector @ reduced[step:, step:]
        )
        reflector = _householder_vector(reduced[step, step + 1 :])
        for rows in reduced[step:, step + 1 :], right[:, step + 1 :]:
            rows -= np.outer(rows @ reflector, 2 * reflector)
    return reduced.diagonal().copy(), reduced.diagonal(1).copy(), right


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Return the squared singular values of a bidiagonal matrix in descending order.

    ``above`` is the superdiagonal. The dqds algorithm computes each value to nearly full relative precision.
    """
    converged = []
    blocks = [((diagonal**2).tolist(), (above**2).tolist(), 0.0)]
    while blocks:
        q, e, total_shift = blocks.pop()
        if not e:
            converged.append(total_shift + q[0])
            continue
        pivots = [q[0]]
        for index, off_diagonal in enumerate(e, 1):
            if off_diagonal <= EPSILON**2 * (total_shift + pivots[-1]):
                blocks += [
                    (q[:index], e[: index - 1], total_shift),
                    (q[index:], e[index:], total_shift),
                ]
                break
            pivots.append(q[index] * (pivots[-1] / (pivots[-1] + off_diagonal)))
        else:
            shift = _estimate_shift(pivots)
            while (transformed := _dqds_transform(q, e, shift)) is None:
                shift /= 2
            blocks.append((*transformed, total_shift + shift))
    return np.sort(converged)[::-1]


def right_singular_vectors(
    diagonal: np.ndarray, above: np.ndarray, squared_values: np.ndarray
) -> np.ndarray:
    """Return orthonormal right singular vectors, one row per entry of ``squared_values``, which must be positive.

    A twisted factorisation gives each vector in one solve. Repeated values would all produce the same vector, so
    later occurrences fall back to inverse iteration from a random starting vector.
    """
    vectors = np.zeros((len(squared_values), len(diagonal)))
    rng = np.random.default_rng(0)
    for index, value in enumerate(squared_values):
        factors = _TwistedFactorisation(diagonal, above, float(value))
        basis = vectors[:index]
        vector, orthogonal_fraction = _orthogonalise(
            basis, factors.solve(np.arange(len(diagonal)) == factors.twist)
        )
        if orthogonal_fraction < _MIN_ORTHOGONAL_FRACTION:
            vector = rng.standard_normal(len(diagonal))
            for _ in range(_INVERSE_ITERATIONS):
                vector, _ = _orthogonalise(basis, factors.solve(vector))
        vectors[index] = vector
    return vectors


class _TwistedFactorisation:
    """Factorisation of ``B.T @ B / value - I``, eliminating from both ends towards the most nearly singular row."""

    def __init__(self, diagonal: np.ndarray, above: np.ndarray, value: float):
        q = (diagonal**2 / value).tolist()
        e = (above**2 / value).tolist()
        size = len(diagonal)
        stationary = [-1.0] * size
        progressive = [q[-1] - 1] * size
        forward_pivots = [0.0] * size
        backward_pivots = [0.0] * size
        for row in range(size - 1):
            forward_pivots[row], ratio = _nonzero_pivot(q[row], stationary[row])
            stationary[row + 1] = e[row] * ratio - 1
        for row in range(size - 1, 0, -1):
            backward_pivots[row], ratio = _nonzero_pivot(e[row - 1], progressive[row])
            progressive[row - 1] = q[row - 1] * ratio - 1
        gamma = np.add(stationary, progressive) + 1
        self.twist = int(np.abs(gamma).argmin())
        self._pivots = [
            *forward_pivots[: self.twist],
            _nonzero_pivot(0.0, float(gamma[self.twist]))[0],
            *backward_pivots[self.twist + 1 :],
        ]
        off_diagonal = (diagonal[:-1] * above / value).tolist()
        self._steps = [
            (row, row + 1, off_diagonal[row] / forward_pivots[row])
            for row in range(self.twist)
        ]
        self._steps += [
            (row, row - 1, off_diagonal[row - 1] / backward_pivots[row])
            for row in range(size - 1, self.twist, -1)
        ]

    def solve(self, rhs: np.ndarray) -> np.ndarray:
        """Solve the factorised system for the right-hand side ``rhs``."""
        values = rhs.astype(np.float64).tolist()
        for row, inner_row, multiplier in self._steps:
            values[inner_row] -= multiplier * values[row]
        values = [value / pivot for value, pivot in zip(values, self._pivots)]
        for row, inner_row, multiplier in reversed(self._steps):
            values[row] -= multiplier * values[inner_row]
        return np.array(values)


def _householder_vector(vector: np.ndarray) -> np.ndarray:
    """Return the unit Householder vector that reflects ``vector`` onto the first axis, or zeros if already on it."""
    if not vector[1:].any():
        return np.zeros(len(vector))
    normal = vector / np.abs(vector).max()
    normal[0] += np.copysign(np.linalg.norm(normal), normal[0])
    return normal / np.linalg.norm(normal)


def _estimate_shift(pivots: list[float]) -> float:
    """Estimate a shift just below the smallest eigenvalue, which lies in ``[1 / sum(1 / pivots), min(pivots)]``."""
    if not min(pivots):
        return 0.0
    return max(
        (1 - 4 * len(pivots) * EPSILON) / sum(1 / pivot for pivot in pivots),
        min(pivots) / 2,
    )


def _dqds_transform(
    q: list[float], e: list[float], shift: float
) -> tuple[list[float], list[float]] | None:
    """Apply one dqds transform, lowering all eigenvalues by ``shift``. Return ``None`` if any would be negative."""
    pivot, new_q, new_e = q[0] - shift, [], []
    for next_q, off_diagonal in zip(q[1:], e):
        if pivot < 0:
            return None
        new_q.append(pivot + off_diagonal)
        new_e.append(next_q * (off_diagonal / new_q[-1]))
        pivot = next_q * (pivot / new_q[-1]) - shift
    return None if pivot < 0 else ([*new_q, pivot], new_e)


def _nonzero_pivot(entry: float, auxiliary: float) -> tuple[float, float]:
    """Return ``pivot = entry + auxiliary`` and ``auxiliary / pivot``, perturbing ``auxiliary`` if the pivot is near 0."""
    if abs(entry + auxiliary) < EPSILON:
        return EPSILON, 1 - entry / EPSILON
    return entry + auxiliary, auxiliary / (entry + auxiliary)


def _orthogonalise(basis: np.ndarray, vector: np.ndarray) -> tuple[np.ndarray, float]:
    """Orthogonalise ``vector`` against ``basis``, returning the unit vector and the fraction of its norm retained."""
    vector = vector / np.linalg.norm(vector)
    for _ in range(2):
        vector -= (basis @ vector) @ basis
    residual_norm = float(np.linalg.norm(vector))
    return vector / (residual_norm or 1), residual_norm
