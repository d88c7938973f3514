"""Compute exact Levenshtein distance up to a limit, in time linear in the text length when there are few edits.

Based on Ukkonen, "Algorithms for Approximate String Matching" (1985). For each edit count and diagonal (the offset
of the second text relative to the first), only the furthest reachable position in the first text is stored.

That algorithm is quadratic in the number of edits. For larger distances, the dynamic programming (DP) matrix is
computed a whole column at a time, following Myers, "A Fast Bit-Vector Algorithm for Approximate String Matching"
(1999).
"""

from functools import lru_cache
from math import isqrt

import numpy as np

# A DP column with this many rows costs about twice as much as a very short one.
_ROWS_PER_STEP = 2000
_COLUMNS_PER_CHECK = 32
_MAX_CACHED_MASKS = 512

_ANCHOR_CHARACTERS = 8
_ANCHOR_SEARCH_WINDOW = 32


def within_edits(first: str, second: str, limit: int) -> bool:
    """Return whether the edit distance is at most ``limit``. A cheap upper bound suffices for most near-duplicates."""
    return (
        _distance_upper_bound(first, second, limit) <= limit
        or edit_distance(first, second, limit) is not None
    )


def edit_distance(first: str, second: str, limit: int) -> int | None:
    """Return the Levenshtein distance between two texts in code points, or None if it exceeds ``limit``."""
    if abs(len(second) - len(first)) > limit:
        return None
    # The common prefix and suffix do not affect the distance. Each pass strips one and reverses both texts.
    for _ in range(2):
        prefix_length = _next_mismatch(first, second, 0, 0)
        first = first[prefix_length:][::-1]
        second = second[prefix_length:][::-1]
    shorter, longer = sorted((first, second), key=len)
    if not shorter:
        return len(longer)
    diagonal_limit = min(
        limit, isqrt(len(shorter) * (1 + len(longer) // _ROWS_PER_STEP)) // 3
    )
    edits = _diagonal_distance(shorter, longer, diagonal_limit)
    return (
        _bit_parallel_distance(shorter, longer, limit)
        if edits is None and diagonal_limit < limit
        else edits
    )


def _distance_upper_bound(first: str, second: str, limit: int) -> int:
    """Compute a greedy upper bound on the distance by replacing everything from a mismatch to the next shared anchor."""
    pos = shift = edits = 0
    while True:
        pos = _next_mismatch(first, second, pos, shift)
        second_pos = pos + shift
        for skipped in range(
            0, min(len(first) - pos - _ANCHOR_CHARACTERS, limit - edits) + 1, 2
        ):
            anchor = first[pos + skipped : pos + skipped + _ANCHOR_CHARACTERS]
            if (
                match_pos := second.find(
                    anchor, second_pos, second_pos + 2 * skipped + _ANCHOR_SEARCH_WINDOW
                )
            ) >= 0:
                break
        else:
            return edits + max(len(first) - pos, len(second) - second_pos)
        pos, shift, edits = (
            pos + skipped,
            match_pos - pos - skipped,
            edits + max(skipped, match_pos - second_pos),
        )


def _bit_parallel_distance(shorter: str, longer: str, limit: int) -> int | None:
    """Run Myers' algorithm, storing each DP column as +1 and -1 delta masks with a bit per character of ``longer``."""
    code_points = np.frombuffer(longer.encode("utf-32-le"), np.uint32)

    @lru_cache(_MAX_CACHED_MASKS)
    def get_match_mask(character: str) -> int:
        return int.from_bytes(
            np.packbits(code_points == ord(character), bitorder="little").tobytes(),
            "little",
        )

    all_ones = (1 << len(longer)) - 1
    vert_plus = all_ones
    vert_minus = 0
    edits = len(longer)
    for column, match_mask in enumerate(map(get_match_mask, shorter), 1):
        diag_zero = (
            ((match_mask & vert_plus) + vert_plus ^ vert_plus) | match_mask | vert_minus
        )
        horiz_plus = (vert_minus | (diag_zero | vert_plus) ^ all_ones) << 1 | 1
        horiz_minus = (vert_plus & diag_zero) << 1
        vert_plus = (horiz_minus | (diag_zero | horiz_plus) ^ all_ones) & all_ones
        vert_minus = horiz_plus & diag_zero & all_ones
        if (len(shorter) - column) % _COLUMNS_PER_CHECK == 0:
            # Distances never decrease along the diagonal ending in the final cell, so an early exit is safe.
            prefix_mask = all_ones >> len(shorter) - column
            edits = (
                column
                + (vert_plus & prefix_mask).bit_count()
                - (vert_minus & prefix_mask).bit_count()
            )
            if edits > limit:
                return None
    return edits


def _diagonal_distance(first: str, second: str, limit: int) -> int | None:
    final_shift = len(second) - len(first)
    furthest = {}
    if abs(final_shift) > limit:
        return None
    for edits in range(limit + 1):
        previous, furthest = furthest, {}
        for shift in range(-min(edits, len(first)), min(edits, len(second)) + 1):
            pos = max(
                previous.get(shift - 1, 0),
                previous.get(shift, -1) + 1,
                previous.get(shift + 1, -1) + 1,
            )
            furthest[shift] = _next_mismatch(first, second, pos, shift)
        if furthest.get(final_shift) == len(first):
            return edits
    return None


def _next_mismatch(first: str, second: str, pos: int, shift: int) -> int:
    """Scan from ``pos`` and return the first index ``i`` where ``first[i] != second[i + shift]`` or either text ends."""
    end = min(len(first), len(second) - shift)
    stride = 1
    while stride and pos < end:
        if second.startswith(first[pos : pos + stride], pos + shift):
            pos, stride = pos + stride, 2 * stride
        else:
            stride //= 2
    return min(pos, end)
