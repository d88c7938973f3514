"""MinHash LSH bands over character n-grams, for texts too many edits apart for the random walk embedding.

``k`` edits change about ``k * k`` positions of a walk, so no number of walks can detect matches at edit distances much
beyond the square root of the text length. An edit only changes the n-grams that overlap it, however, so the fraction
of shared n-grams tracks the edit rate.

Unrelated texts share more n-grams as they get longer. Lengths are therefore bucketed into levels by powers of four,
with wider n-grams at each level. A text gets bands for every level that could contain a longer match.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from trackrecord.llm.arrays import (
    GOLDEN_GAMMA,
    count_values,
    mix64,
    group_offsets,
    group_indices,
    concat_ranges,
)
from trackrecord.llm.batches import to_list_array, split_batches
from trackrecord.llm.words import hash_shingles

ROWS_PER_BAND = 4

_MAX_TEXT_LENGTH = 2**31


def minhash_bands(text: Column, num_bands: int, min_similarity: float) -> Column:
    """Compute LSH band hashes. At n-gram Jaccard similarity ``s``, each matches with probability ``s ** ROWS_PER_BAND``."""

    @F.arrow_udf("array<long>")
    def band_hashes_udf(texts: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [
                _compute_band_hashes(batch["text"], num_bands, min_similarity)
                for batch in batches
            ]
        )

    return band_hashes_udf(F.coalesce(text, F.lit("")))


def _compute_band_hashes(
    texts: pa.Array, num_bands: int, min_similarity: float
) -> pa.ListArray:
    lengths = pc.utf8_length(texts).to_numpy()
    max_match_lengths = np.minimum(
        lengths / max(min_similarity, 1 / _MAX_TEXT_LENGTH) + 1, _MAX_TEXT_LENGTH
    )
    min_levels = _length_level(lengths)
    max_levels = _length_level(max_match_lengths)
    offsets = group_offsets(max_levels - min_levels + 1)
    hashes = np.empty((offsets[-1], num_bands), np.uint64)
    for level in range(min_levels.min(), max_levels.max() + 1):
        indices = np.flatnonzero((min_levels <= level) & (level <= max_levels))
        if len(indices):
            hashes[offsets[indices] + level - min_levels[indices]] = (
                _minhash_signatures(
                    *_hash_ngrams(texts.take(indices), 2 * level), num_bands
                )
            )
    return to_list_array(hashes.ravel().view(np.int64), np.diff(offsets) * num_bands)


def _length_level(lengths: np.ndarray) -> np.ndarray:
    return np.maximum((np.frexp(lengths)[1] - 1) // 2, 1)


def _hash_ngrams(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hashes of the padded texts and each text's start offset. Repeats count as distinct n-grams."""
    padding = "\0" * (width - 1)
    code_points = np.frombuffer(
        "".join(padding + text for text in texts.to_pylist()).encode("utf-32-le"),
        np.uint32,
    )
    sizes = pc.utf8_length(texts).to_numpy() + width - 1
    hashes = hash_shingles(code_points.astype(np.uint64), width) >> 32
    keys, counts = count_values(group_indices(sizes).astype(np.uint64) << 32 | hashes)
    occurrence_keys = concat_ranges(0, counts) << 32 | np.repeat(
        keys.astype(np.uint32), counts
    )
    return mix64(occurrence_keys).astype(np.uint32), group_offsets(sizes)[:-1]


def _minhash_signatures(
    ngrams: np.ndarray, starts: np.ndarray, num_bands: int
) -> np.ndarray:
    """Return one row of band hashes per text. Each odd multiplier defines a permutation of the n-gram hashes."""
    multipliers = mix64(np.arange(ROWS_PER_BAND * num_bands)).astype(np.uint32) | 1
    minhashes = np.stack(
        [
            np.minimum.reduceat(ngrams * multiplier, starts)
            for multiplier in multipliers
        ],
        axis=1,
    )
    hashes = np.arange(num_bands, dtype=np.uint64)
    for band_row in np.split(minhashes, ROWS_PER_BAND, axis=1):
        hashes = mix64(hashes * GOLDEN_GAMMA + band_row)
    return hashes
