"""Text fingerprints based on a randomised embedding of edit distance into Hamming distance.

Follows Chakraborty, Goldenberg and Koucky, "Streaming algorithms for embedding and computing edit distance in the
low distance regime" (2016). At each step, a walk emits its current character, and a random bit decides whether it
advances. The bit is shared by all texts and keyed by the step and the character. After an edit, the walks over two
texts are misaligned until their offset, itself a random walk, returns to zero. ``k`` edits therefore change about
``k * k`` positions.

A fingerprint stores a 4-bit hash (one hex digit) for each sampled position of several walks. Positions are chosen by
consistent sampling: a longer text samples the same position as a shorter one with probability equal to their length
ratio. The fraction of matching digits thus estimates the Hamming similarity of two full embeddings of any length.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from trackrecord.llm.arrays import mix64, group_offsets
from trackrecord.llm.batches import split_batches

WALKS = 8
SAMPLES_PER_WALK = 32
DIGITS = WALKS * SAMPLES_PER_WALK

_BATCH_BYTES = 8 * 1024 * 1024
_STRIP_CHARACTERS = 128

# With fewer texts left than this, a plain loop is faster than a NumPy call per character.
_MIN_VECTORISED_TEXTS = 4

_PADDING = 0x110000
_HEX = np.frombuffer(b"0123456789abcdef", np.uint8)


def edit_fingerprint(text: Column, seed: int = 0) -> Column:
    """Compute a fingerprint of ``DIGITS`` hex digits for a text of any length. Null is treated as an empty string.

    The result depends only on the text and the seed, so identical texts have identical fingerprints.
    """

    @F.arrow_udf("string")
    def fingerprint_udf(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        walks = RandomWalks(seed)
        for texts in arrays:
            batches = split_batches([pa.record_batch({"text": texts})], _BATCH_BYTES)
            yield pa.array(
                [
                    digits
                    for batch in batches
                    for digits in walks.fingerprints(batch["text"])
                ],
                pa.string(),
            )

    return fingerprint_udf(F.coalesce(text, F.lit("")))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate the Hamming similarity (0 to 1) of two embeddings from their fingerprints. Null if either is null."""
    words = (F.regexp_extract_all(digits, F.lit(".{8}"), 0) for digits in (left, right))
    xor_words = F.zip_with(
        *words, lambda x, y: _hex_to_long(x).bitwiseXOR(_hex_to_long(y))
    )
    mismatches = F.aggregate(
        xor_words, F.lit(0), lambda acc, bits: acc + _count_nonzero_digits(bits)
    )
    # Correct for hash collisions: different characters map to the same digit with probability 1/16.
    return F.when(
        left.isNotNull() & right.isNotNull(),
        F.greatest(1 - mismatches / (DIGITS * 15 / 16), F.lit(0.0)),
    )


class RandomWalks:
    """Seeded random walks shared by all texts.

    The random bits form one circular buffer. Each walk has its own start position, and each character reads the
    buffer at its own offset. The distance to the next set bit is the dwell time: the steps spent on that character.
    """

    def __init__(self, seed: int):
        positions, self._seed = np.arange(1 << 16), seed
        set_bits = np.flatnonzero(mix64(positions, 4 * seed) & 1)
        next_set_bits = np.append(set_bits, set_bits[0] + len(positions))[
            np.searchsorted(set_bits, positions)
        ]
        self._stays = (next_set_bits - positions + 1).astype(np.uint8)
        self._origins = mix64(np.arange(WALKS), 4 * seed + 1).astype(np.uint16)
        # Precompute each sample's successive positions as the text length grows, as in jump consistent hashing.
        draws = ((mix64(np.arange(64 * DIGITS), 4 * seed + 2) >> 11) + 1).reshape(
            64, DIGITS
        ) / 2.0**53
        jumps = accumulate(
            draws,
            lambda position, draw: np.floor((position + 1) / draw),
            initial=np.zeros(DIGITS),
        )
        self._jumps = np.minimum(np.stack(list(jumps), axis=1), 2**32 - 1).astype(
            np.uint32
        )

    def fingerprints(self, texts: pa.Array) -> Iterator[str]:
        """Yield the fingerprint of each text."""
        lengths = pc.utf8_length(texts).to_numpy()
        code_points = np.frombuffer(
            "".join(texts.to_pylist()).encode("utf-32-le"), np.uint32
        )
        dwell_times = self.stays(code_points, lengths)
        for start, length in zip(group_offsets(lengths).tolist(), lengths.tolist()):
            yield self._digits(
                code_points[start : start + length], dwell_times[start : start + length]
            )

    def stays(self, code_points: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return how many times each walk emits each code point of the concatenated texts.

        Vectorised across all walks and texts, one character at a time, until only a few long texts remain.
        """
        shifts = mix64(
            np.arange(code_points.max(initial=0) + 1), 4 * self._seed + 3
        ).astype(np.uint16)[code_points]
        dwell_times = np.empty((len(code_points), WALKS), np.uint8)
        offsets = group_offsets(lengths)
        rows = dwell_times.view(f"V{WALKS}")[:, 0]
        row_type = f"V{WALKS}"
        cursors = offsets[:-1]
        ends = offsets[1:]
        steps = np.repeat(self._origins[:, None], len(lengths), axis=1)
        while np.count_nonzero(unfinished := cursors < ends) >= _MIN_VECTORISED_TEXTS:
            cursors = cursors[unfinished]
            ends = ends[unfinished]
            steps = steps.compress(unfinished, axis=1)
            positions = cursors + np.arange(_STRIP_CHARACTERS)[:, None]
            chunk = np.empty((_STRIP_CHARACTERS, *steps.shape), np.uint8)
            for shift, dwell_time in zip(shifts.take(positions, mode="clip"), chunk):
                steps += self._stays.take(steps + shift, None, dwell_time, "wrap")
            in_bounds = positions < ends
            rows[positions[in_bounds]] = (
                chunk.transpose(0, 2, 1).copy().view(row_type)[..., 0][in_bounds]
            )
            cursors = cursors + _STRIP_CHARACTERS
        for start, end, walk_steps in zip(cursors, ends, steps.T):
            if start < end:
                dwell_times[start:end] = self._finish(shifts[start:end], walk_steps)
        return dwell_times

    def _finish(self, shifts: np.ndarray, steps: np.ndarray) -> np.ndarray:
        dwell_table = self._stays.tobytes()
        dwell_times = bytearray()
        for step in steps.tolist():
            for shift in shifts.data:
                dwell_times.append(dwell_time := dwell_table[step + shift & 0xFFFF])
                step += dwell_time
        return np.frombuffer(dwell_times, np.uint8).reshape(WALKS, -1).T

    def _digits(self, code_points: np.ndarray, dwell_times: np.ndarray) -> str:
        """Sample and hash the first ``2 * len(code_points)`` steps of each walk, which is its expected length."""
        samples = np.arange(DIGITS)
        emitted = np.full(DIGITS, _PADDING)
        if len(code_points):
            steps = self._jumps[
                samples, np.argmax(self._jumps >= 2 * len(code_points), axis=1) - 1
            ]
            offsets = group_offsets(dwell_times.T.ravel())
            walk_starts = samples // SAMPLES_PER_WALK * len(code_points)
            char_indices = (
                np.searchsorted(offsets, offsets[walk_starts] + steps, "right")
                - 1
                - walk_starts
            )
            emitted = np.where(
                char_indices < len(code_points),
                code_points.take(char_indices, mode="clip"),
                emitted,
            )
        return (
            _HEX[mix64(emitted * DIGITS + samples, self._seed) >> 60].tobytes().decode()
        )


def _hex_to_long(digits: Column) -> Column:
    return F.conv(digits, 16, 10).cast("long")


def _count_nonzero_digits(bits: Column) -> Column:
    folded = (
        bits.bitwiseOR(F.shiftright(bits, 1))
        .bitwiseOR(F.shiftright(bits, 2))
        .bitwiseOR(F.shiftright(bits, 3))
    )
    return F.bit_count(folded.bitwiseAND(0x11111111))
