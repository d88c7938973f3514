"""Find similar models with locality-sensitive hashing (LSH), avoiding an all-pairs comparison.

Each model's vector is feature-hashed to a fixed length and reduced to the signs of random projections (Charikar,
"Similarity Estimation Techniques from Rounding Algorithms", 2002). Exact similarity is computed only for pairs
that match on a whole band and on most bits of a longer fingerprint. There are therefore no false positives,
and a pair exactly at the threshold is missed with a probability of about ``MISS_RATE``.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackrecord.operators.joins import Lookup, join_lookup, salted_join
from trackrecord.operators.keyed import get_latest_records
from trackrecord.operators.series import count_times, zero_padded_moments
from trackrecord.operators.submissions import explode_positions, snapshots
from trackrecord.sources.scratch import materialize

MISS_RATE = 0.001

_FOLDED_LENGTH = 1024
_FINGERPRINT_WORDS = 8
_MODELS_PER_PRODUCT = 1000


def find_copied_models(submissions: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Return model pairs whose submitted positions have a cosine ``similarity`` of at least ``threshold``."""
    entries = materialize(
        explode_positions(snapshots(submissions)).selectExpr(
            "model_id", "ts", "symbol", "pos AS value"
        )
    )
    model_stats = entries.groupBy("model_id").agg(
        F.lit(0.0).alias("mean"), F.expr("sqrt(sum(value * value)) AS norm")
    )
    return _find_similar_pairs(
        entries, ["ts", "symbol"], model_stats, np.zeros(_FOLDED_LENGTH), threshold
    )


def find_correlated_models(
    returns: DataFrame, threshold: float = 0.9, min_periods: int = 30
) -> DataFrame:
    """Return model pairs with a return ``correlation`` of at least ``threshold``, treating missing returns as 0."""
    num_timestamps = count_times(returns)
    moments = zero_padded_moments(returns, num_timestamps).where(
        F.col("periods") >= min_periods
    )
    model_stats = moments.select(
        "model_id",
        "mean",
        (F.col("std") * math.sqrt(max(num_timestamps - 1, 0))).alias("norm"),
    )

    # Feature hashing is linear, so a hashed series can be centred by subtracting mean * hashed_ones.
    hashed_ones = np.zeros(_FOLDED_LENGTH)
    for bucket, value in _hash_features(
        returns.select("ts").distinct().withColumn("value", F.lit(1.0)), [], ["ts"]
    ).collect():
        hashed_ones[bucket] = value
    pairs = _find_similar_pairs(
        returns.withColumnRenamed("ret", "value"),
        ["ts"],
        model_stats,
        hashed_ones,
        threshold,
        num_timestamps,
    )
    return pairs.withColumnRenamed("similarity", "correlation")


def _find_similar_pairs(
    entries: DataFrame,
    index_cols: Sequence[str],
    model_stats: DataFrame,
    hashed_ones: np.ndarray,
    threshold: float,
    length: int = 0,
) -> DataFrame:
    """Return model pairs whose centred vectors of size ``length`` have a cosine of at least ``threshold``."""
    members = materialize(
        _with_shape(entries, index_cols, model_stats.where(F.col("norm") > 0))
    )
    members = _verify_duplicate_groups(entries, index_cols, members)
    # Deduplicate models that are identical up to scale, so each group is searched once regardless of its size.
    representatives = materialize(get_latest_records(members, ["shape"], ["model_id"]))
    entries = materialize(
        join_lookup(entries, representatives, ["model_id"]).select(
            "shape", *index_cols, "value"
        )
    )

    bit_match_prob = 1 - math.acos(threshold) / math.pi
    # Widen the bands as the model count grows to keep random collisions per model roughly constant.
    band_bits = max(representatives.count().bit_length() + 2, 12)
    bands = math.ceil(-math.log(MISS_RATE) / bit_match_prob**band_bits)
    signatures = materialize(
        _add_lsh_signatures(
            _hash_features(entries, ["shape"], index_cols),
            representatives,
            hashed_ones,
            band_bits,
            bands,
        )
    )
    scored = _exact_cosines(
        materialize(_candidates(signatures, bit_match_prob)),
        entries,
        index_cols,
        length,
    )

    self_pairs = representatives.selectExpr(
        "shape AS a", "shape AS b", "1D AS similarity"
    )
    pairs = materialize(
        scored.where(F.col("similarity") >= threshold).unionByName(self_pairs)
    )
    pairs = salted_join(
        members.selectExpr("shape AS a", "model_id AS one"), pairs, ["a"]
    )
    pairs = salted_join(
        materialize(pairs), members.selectExpr("shape AS b", "model_id AS other"), ["b"]
    )
    return pairs.where("a != b OR one < other").selectExpr(
        "least(one, other) AS model_a", "greatest(one, other) AS model_b", "similarity"
    )


def _normalised_value() -> Column:
    """Return an entry of the centred unit vector as a fixed-point integer with 12 decimal places."""
    return F.floor((F.col("value") - F.col("mean")) / F.col("norm") * 1e12 + 0.5)


def _with_shape(
    entries: DataFrame, index_cols: Sequence[str], model_stats: DataFrame
) -> DataFrame:
    """Add a ``shape`` column that hashes the ``_normalised_value`` of all of a model's entries."""
    grouped = join_lookup(entries, model_stats, ["model_id"]).groupBy(
        model_stats.columns
    )
    return grouped.agg(
        F.bit_xor(F.xxhash64(*index_cols, _normalised_value())).alias("shape")
    )


def _verify_duplicate_groups(
    entries: DataFrame, index_cols: Sequence[str], members: DataFrame
) -> DataFrame:
    """Resolve hash collisions: if models with the same ``shape`` differ in any entry, give each its own."""
    duplicate_groups = Lookup(
        members.groupBy("shape").agg(F.count("*").alias("members")).where("members > 1")
    )
    if not duplicate_groups.count:
        return members
    member_entries = join_lookup(
        entries, duplicate_groups.join(members, ["shape"]), ["model_id"]
    )
    match_counts = member_entries.groupBy(
        "shape", "members", *index_cols, _normalised_value()
    ).agg(F.count("*").alias("agreeing"))
    collisions = Lookup(
        match_counts.where("agreeing != members")
        .select("shape", F.lit(True).alias("mixed"))
        .distinct()
    )
    if not collisions.count:
        return members
    resolved_shape = F.when(F.col("mixed"), F.xxhash64("shape", "model_id")).otherwise(
        F.col("shape")
    )
    return materialize(
        collisions.join(members, ["shape"], "left")
        .withColumn("shape", resolved_shape)
        .drop("mixed")
    )


def _hash_features(
    entries: DataFrame, keys: Sequence[str], index_cols: Sequence[str]
) -> DataFrame:
    """Map each coordinate to a ``cell`` bucket by signed feature hashing, which preserves angles on average."""
    hashed = F.xxhash64(*index_cols)
    signed_value = F.when(hashed < 0, -F.col("value")).otherwise(F.col("value"))
    return entries.groupBy(
        *keys, F.pmod(hashed, F.lit(_FOLDED_LENGTH)).alias("cell")
    ).agg(F.sum(signed_value).alias("value"))


def _add_lsh_signatures(
    hashed_features: DataFrame,
    model_stats: DataFrame,
    hashed_ones: np.ndarray,
    band_bits: int,
    bands: int,
) -> DataFrame:
    """Add each model's ``fingerprint`` and ``bands``: signs of random projections, seeded identically in all tasks."""
    fingerprint_bits = 64 * _FINGERPRINT_WORDS

    def compute_signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        planes = np.random.default_rng(0).standard_normal(
            (_FOLDED_LENGTH, fingerprint_bits + band_bits * bands), np.float32
        )
        for batch in batches:
            for start in range(0, len(batch), _MODELS_PER_PRODUCT):
                rows = batch.iloc[start : start + _MODELS_PER_PRODUCT]
                vectors = -np.outer(rows["mean"], hashed_ones)
                for vector, buckets, values in zip(
                    vectors, rows["cells"], rows["values"]
                ):
                    vector[buckets] += values
                signs = (vectors / rows[["norm"]].to_numpy()).astype(
                    np.float32
                ) @ planes > 0
                yield rows[["shape", "mean", "norm"]].assign(
                    fingerprint=list(
                        np.packbits(signs[:, :fingerprint_bits], axis=1).view(np.int64)
                    ),
                    bands=list(
                        signs[:, fingerprint_bits:].reshape(-1, bands, band_bits)
                        @ (1 << np.arange(band_bits))
                    ),
                )

    packed = hashed_features.groupBy("shape").agg(
        F.collect_list(F.struct("cell", "value")).alias("folded")
    )
    vectors = packed.selectExpr(
        "shape", "folded.cell AS cells", "folded.value AS values"
    ).join(model_stats, "shape")
    return vectors.mapInPandas(
        compute_signatures,
        "shape long, mean double, norm double, fingerprint array<long>, bands array<long>",
    )


def _candidates(signatures: DataFrame, bit_match_prob: float) -> DataFrame:
    """Return shape pairs ``a`` < ``b`` that share an LSH bucket and whose fingerprints are close in Hamming distance."""
    num_bits = 64 * _FINGERPRINT_WORDS
    max_distance = num_bits * (1 - bit_match_prob) + 5 * math.sqrt(
        num_bits * bit_match_prob * (1 - bit_match_prob)
    )
    hamming_sql = " + ".join(
        f"bit_count(a.fingerprint[{i}] ^ b.fingerprint[{i}])"
        for i in range(_FINGERPRINT_WORDS)
    )
    bucket_keys = ["band", "signs"]
    bucketed = signatures.select(
        F.struct(signatures.drop("bands").columns).alias("a"),
        F.posexplode("bands").alias(*bucket_keys),
    )
    collisions = materialize(
        join_lookup(
            bucketed,
            bucketed.groupBy(*bucket_keys).count().where("count > 1"),
            bucket_keys,
            "left_semi",
        )
    )
    pairs = salted_join(collisions, collisions.withColumnRenamed("a", "b"), bucket_keys)
    candidates = pairs.where(f"a.shape < b.shape AND {hamming_sql} <= {max_distance}")
    return candidates.selectExpr(
        "a.shape AS a",
        "b.shape AS b",
        "a.mean AS mean_a",
        "b.mean AS mean_b",
        "a.norm * b.norm AS scale",
    ).distinct()


def _exact_cosines(
    candidates: DataFrame, entries: DataFrame, index_cols: Sequence[str], length: int
) -> DataFrame:
    """Compute each candidate pair's exact cosine similarity, summing over the entries of ``b`` only.

    The centred values of ``a`` sum to 0, which determines their sum over the remaining coordinates.
    """
    entries = join_lookup(
        entries,
        candidates.select(F.explode(F.array("a", "b")).alias("shape")).distinct(),
        ["shape"],
    )
    terms = salted_join(
        entries.selectExpr("shape AS b", *index_cols, "value AS y"), candidates, ["b"]
    ).join(
        entries.selectExpr("shape AS a", *index_cols, "value AS x").hint("merge"),
        ["a", *index_cols],
        "left",
    )
    x = F.expr("coalesce(x, 0) - mean_a")
    y = F.expr("y - mean_b")
    sparse_correction = F.when(
        F.count("*") < length, F.max("mean_b") * F.sum(x)
    ).otherwise(0.0)
    return terms.groupBy("a", "b").agg(
        ((F.sum(x * y) + sparse_correction) / F.max("scale")).alias("similarity")
    )
