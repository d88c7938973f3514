"""Build a packing plan from a histogram of piece lengths using non-negative least squares.

Based on Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). A pattern is a combination of
lengths that fills a sequence exactly. Pattern repeat counts are fitted to the histogram and rounded, and the remaining
pieces are packed with best-fit decreasing. The cost depends on the sequence length, not on the corpus size.
"""

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np

from trackrecord.llm.arrays import group_indices

# (piece length, number of pieces) pairs.
Pattern = tuple[tuple[int, int], ...]

# (pattern, number of sequences) pairs.
Plan = list[tuple[Pattern, int]]

MAX_PIECES = 6
PATTERNS_PER_LENGTH = 16

_ITERATIONS = 300


def plan_sequences(histogram: np.ndarray) -> Plan:
    """Pack exactly ``histogram[n]`` pieces of each length ``n`` into sequences of up to ``len(histogram) - 1`` tokens."""
    lengths, piece_counts = enumerate_patterns(histogram)
    plan, residual = round_repeats(
        lengths, piece_counts, fit_repeats(lengths, piece_counts, histogram), histogram
    )
    return plan + best_fit_decreasing(residual)


def enumerate_patterns(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Generate exact-fit patterns from observed lengths: a long piece, a medium piece, and repeats of a short one.

    Returns each pattern's three lengths and their piece counts; both are 0 for an unused slot. The candidates for a
    long length are the piece alone or with its complement, plus up to ``PATTERNS_PER_LENGTH`` other patterns, sampled
    with a fixed seed and weighted by the frequency of their lengths.
    """
    capacity = len(histogram) - 1
    observed_lengths = np.flatnonzero(histogram)
    rng = np.random.default_rng(0)
    frequencies = histogram.astype(float)
    patterns = [np.zeros((0, 4), np.int64)]
    allowed_counts = np.arange(1, MAX_PIECES - 1)
    for long_length in observed_lengths:
        free_space = capacity - long_length
        if free_space == 0 or (free_space <= long_length and histogram[free_space]):
            patterns.append(np.array([[long_length, free_space, 0, 0]]))
        # The medium piece fills the remaining space, and its length must be between the short and long lengths.
        low = np.searchsorted(
            observed_lengths, (free_space - long_length) / allowed_counts
        )
        high = np.maximum(
            low,
            np.searchsorted(
                observed_lengths, free_space // (allowed_counts + 1), "right"
            ),
        )
        short_lengths = np.concatenate(
            [observed_lengths[a:b] for a, b in zip(low, high)]
        )
        short_counts = allowed_counts[group_indices(high - low)]
        medium_lengths = free_space - short_counts * short_lengths
        priorities = (
            frequencies[medium_lengths]
            * frequencies[short_lengths]
            / rng.exponential(size=len(short_lengths))
        )
        sampled = np.flatnonzero(priorities)
        if len(sampled) > PATTERNS_PER_LENGTH:
            sampled = np.sort(
                np.argpartition(priorities, -PATTERNS_PER_LENGTH)[-PATTERNS_PER_LENGTH:]
            )
        patterns.append(
            np.column_stack(
                [
                    np.full(len(sampled), long_length),
                    medium_lengths[sampled],
                    short_lengths[sampled],
                    short_counts[sampled],
                ]
            )
        )
    table = np.concatenate(patterns)
    return table[:, :3], np.column_stack([table[:, :2] > 0, table[:, 3]])


def fit_repeats(
    lengths: np.ndarray, piece_counts: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Find repeat counts ``x >= 0`` that minimize ``|A x - histogram|``, where column ``j`` of ``A`` is pattern ``j``.

    Each length's error is weighted by its token count, because short pieces are easy to pack later. The solver is
    projected gradient descent with Nesterov momentum. Each pattern's step size is the inverse of its row sum in
    ``A'WA``, which cannot overshoot because all entries are non-negative.
    """
    weights, lengths, piece_counts = (
        np.arange(len(histogram)),
        lengths.T.copy(),
        piece_counts.T.astype(float, order="C"),
    )

    def gradient(repeats: np.ndarray, target: np.ndarray | int) -> np.ndarray:
        fitted_histogram = np.bincount(
            lengths.ravel(), (piece_counts * repeats).ravel(), len(histogram)
        )
        return (piece_counts * (weights * (fitted_histogram - target))[lengths]).sum(
            axis=0
        )

    step_sizes = 1 / gradient(np.ones(lengths.shape[1]), 0)
    repeats = lookahead = np.zeros(lengths.shape[1])
    for iteration in range(_ITERATIONS):
        repeats, prev_repeats = (
            np.maximum(lookahead - step_sizes * gradient(lookahead, histogram), 0),
            repeats,
        )
        lookahead = repeats + iteration / (iteration + 3) * (repeats - prev_repeats)
    return repeats


def round_repeats(
    lengths: np.ndarray,
    piece_counts: np.ndarray,
    repeats: np.ndarray,
    histogram: np.ndarray,
) -> tuple[Plan, np.ndarray]:
    """Round repeat counts, largest first and capped by the available pieces. Return the plan and residual histogram."""
    plan = []
    residual = histogram.copy()
    rounded = np.rint(repeats).astype(np.int64)
    for row in np.argsort(-repeats, kind="stable")[: np.count_nonzero(rounded)]:
        counts_by_length = defaultdict(int)
        for length, count in zip(lengths[row].tolist(), piece_counts[row].tolist()):
            counts_by_length[length] += count
        pattern = tuple(
            (length, count) for length, count in counts_by_length.items() if count
        )
        if num_sequences := int(
            min(rounded[row], *(residual[length] // count for length, count in pattern))
        ):
            plan.append((pattern, num_sequences))
            for length, count in pattern:
                residual[length] -= count * num_sequences
    return plan, residual


def best_fit_decreasing(histogram: np.ndarray) -> Plan:
    """Run best-fit decreasing bin packing, filling all sequences that share a pattern in one step."""
    capacity = len(histogram) - 1
    free_spaces = []
    bins_by_free_space = defaultdict(list)

    def add_bins(free_space: int, pattern: Pattern, num_sequences: int) -> None:
        if num_sequences:
            insort(free_spaces, free_space)
            bins_by_free_space[free_space].append((pattern, num_sequences))

    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            best_fit_index = bisect_left(free_spaces, length)
            free_space = (
                free_spaces.pop(best_fit_index)
                if best_fit_index < len(free_spaces)
                else capacity
            )
            count = min(free_space // length, remaining)
            pattern, num_available = (
                bins_by_free_space[free_space].pop()
                if free_space < capacity
                else ((), remaining // count)
            )
            num_filled = min(num_available, remaining // count)
            add_bins(free_space, pattern, num_available - num_filled)
            add_bins(
                free_space - count * length, (*pattern, (length, count)), num_filled
            )
            remaining -= count * num_filled
    return [entry for entries in bins_by_free_space.values() for entry in entries]
