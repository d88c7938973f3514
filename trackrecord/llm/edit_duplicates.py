"""Cluster near-duplicate documents by edit distance, using LSH banding on ``edit_embedding`` fingerprints.

Based on Zhang and Zhang, "EmbedJoin" (2017). Each band is a random sample of digits from one random walk. Walks
diverge after many edits, so bands from ``minhash_bands`` are used as well. Distinct texts that collide in either
kind of band become candidate pairs, which are verified exactly against the edit limit.

To avoid enumerating all pairs in a bucket, each round compares a few pivots with the members outside their connected
component and then removes the pivots. A bucket is resolved once its remaining members share a component, so any
number of near-duplicates takes one round. The pivot count doubles each round, which keeps the number of rounds low
without losing any edges.
"""

from collections.abc import Iterator
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackrecord.llm.arrays import mix64
from trackrecord.llm.batches import Batches, map_partitions
from trackrecord.llm.documents import select_texts, with_component_id
from trackrecord.llm.edit_distance import within_edits
from trackrecord.llm.edit_embedding import SAMPLES_PER_WALK, WALKS, edit_fingerprint
from trackrecord.llm.gram_bands import minhash_bands
from trackrecord.operators.components import connected_components
from trackrecord.operators.joins import Lookup, join_lookup, salted_join
from trackrecord.session import get_shuffle_partitions, create_literal_df
from trackrecord.sources.scratch import materialize, materialize_as_parquet


def edit_duplicates(
    docs: DataFrame,
    max_edits: int | None = None,
    min_similarity: float = 0.8,
    bands: int = 48,
    digits_per_band: int = 12,
    exhaustive: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the cluster's minimum id) for each row of ``docs``.

    Two texts match if their edit distance is at most ``1 - min_similarity`` times the longer length, and at most
    ``max_edits`` if set. Matches are verified exactly, but candidate generation is probabilistic. Recall is nearly
    complete when edits form contiguous passages or are scattered over at most 1/30 of the characters. Many pairs
    with denser scattered edits are missed, and increasing ``bands`` improves recall. Each increment of
    ``digits_per_band`` keeps unrelated texts apart in a corpus seven times as large. An ``exhaustive`` search has
    full recall, but compares all texts of similar length that are not already connected.

    Texts are never truncated. Null text is treated as empty, and identical texts always share a cluster. Duplicate
    rows are preserved, and a row with a null id never determines the cluster id. Other columns are ignored, and
    empty input produces an empty result.
    """
    texts = select_texts(docs).withColumn("node", F.unhex(F.md5("text")))
    fingerprints = texts.withColumns(
        {"length": F.length("text"), "fingerprint": edit_fingerprint(F.col("text"))}
    )
    fingerprints = materialize_as_parquet(
        fingerprints.withColumn(
            "grams", minhash_bands(F.col("text"), bands, min_similarity)
        ).drop("text")
    )
    bucket_keys = (
        _length_buckets(min_similarity)
        if exhaustive
        else F.concat(_band_hashes(bands, digits_per_band), "grams")
    )
    members = _members(fingerprints, bucket_keys)
    members = members.withColumn("root", F.col("node"))
    edges = create_literal_df(docs.sparkSession, [], "a binary, b binary")
    for iteration in count():
        sample_hash = F.xxhash64("node", F.lit(iteration))
        bucket_stats = members.groupBy("bucket").agg(
            (F.min("root") != F.max("root")).alias("mixed"),
            F.count("*").alias("size"),
            F.min(sample_hash).alias("lowest"),
        )
        unresolved_buckets = Lookup(bucket_stats.filter("mixed").drop("mixed"))
        if not unresolved_buckets.count:
            break
        is_pivot = (sample_hash == F.col("lowest")) | (
            (sample_hash / 2.0**64 + 0.5) * F.col("size") < 2.0**iteration - 1
        )
        members = unresolved_buckets.join(members, ["bucket"])
        members = materialize_as_parquet(
            members.select("bucket", "node", "root", "length", is_pivot.alias("pivot"))
        )
        pivots = (
            members.filter("pivot")
            .drop("pivot")
            .toDF("bucket", "other", "other_root", "other_length")
        )
        pairs = salted_join(members, pivots, ["bucket"]).filter("root != other_root")
        length_ratio = F.try_divide(
            F.least("length", "other_length"), F.greatest("length", "other_length")
        )
        pairs = pairs.filter(length_ratio >= min_similarity)
        verified_pairs = _verify_pairs(pairs, texts, max_edits, min_similarity)
        edges = materialize_as_parquet(
            connected_components(edges.union(verified_pairs))
        )
        members = join_lookup(
            members.filter("NOT pivot").drop("root", "pivot"), edges, ["node"], "left"
        )
        members = members.withColumn("root", F.coalesce("root", "node"))
    return with_component_id(fingerprints, "node", edges).select(
        "doc_id", "fingerprint", "component_id"
    )


def _members(fingerprints: DataFrame, bucket_keys: Column) -> DataFrame:
    """Return one row per distinct text and bucket, excluding singleton buckets."""
    deduplicated = (
        fingerprints.drop("doc_id")
        .distinct()
        .repartition(get_shuffle_partitions(fingerprints.sparkSession))
    )
    with_buckets = materialize(
        deduplicated.select("node", "length", bucket_keys.alias("buckets"))
    )
    members = with_buckets.select(
        "node", "length", F.explode("buckets").alias("bucket")
    )
    shared_buckets = (
        members.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    return materialize_as_parquet(
        join_lookup(members, shared_buckets, ["bucket"], "left_semi")
    )


def _length_buckets(min_similarity: float) -> Column:
    """Assign each text to two buckets so that texts close enough in ``length`` to match share at least one."""
    bucket = F.floor(
        F.log(1.01 / max(min_similarity, 1e-10), F.greatest("length", F.lit(1)))
    )
    return F.array(bucket, bucket + 1)


def _band_hashes(bands: int, digits_per_band: int) -> Column:
    """Hash each LSH band of the ``fingerprint`` column."""
    random_keys = mix64(np.arange(bands * SAMPLES_PER_WALK)).reshape(bands, -1)
    positions = (
        np.argsort(random_keys)[:, :digits_per_band]
        + np.arange(bands)[:, None] % WALKS * SAMPLES_PER_WALK
        + 1
    )
    positions_by_band = F.array(*map(F.lit, positions.astype(np.int32)))

    def hash_band(band_positions: Column, band_index: Column) -> Column:
        return F.xxhash64(
            band_index,
            F.transform(
                band_positions, lambda pos: F.substring("fingerprint", pos, F.lit(1))
            ),
        )

    return F.transform(positions_by_band, hash_band)


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, max_edits: int | None, min_similarity: float
) -> DataFrame:
    """Return the distinct (``node``, ``other``) pairs whose texts are within the edit distance limit.

    A pivot appears in as many pairs as its bucket has members, so texts are joined through a ``Lookup`` to handle
    the skew.
    """

    def is_near_duplicate(first: str, second: str) -> bool:
        max_length = max(len(first), len(second))
        limit = ceil((1 - min_similarity) * max_length)
        if (max_length - limit) / max_length < min_similarity:
            limit -= 1
        return within_edits(
            first, second, limit if max_edits is None else min(limit, max_edits)
        )

    def verify_batches(batches: Batches) -> Iterator[list[pa.Array]]:
        for batch in batches:
            is_match = map(
                is_near_duplicate,
                batch["first"].to_pylist(),
                batch["second"].to_pylist(),
            )
            yield batch.select(["a", "b"]).filter(
                pa.array(is_match, pa.bool_())
            ).columns

    pairs = pairs.selectExpr("least(node, other) AS a", "greatest(node, other) AS b")
    pairs = materialize(
        pairs.repartition(
            get_shuffle_partitions(pairs.sparkSession), "a", "b"
        ).distinct()
    )
    candidate_nodes = pairs.select(
        F.explode(F.array("a", "b")).alias("node")
    ).distinct()
    text_lookup = Lookup(
        join_lookup(
            texts.select("node", "text"), candidate_nodes, ["node"], "left_semi"
        ).distinct()
    )
    for node_col, text_col in (("a", "first"), ("b", "second")):
        pairs = text_lookup.join(
            pairs.withColumn("node", F.col(node_col)), ["node"]
        ).withColumnRenamed("text", text_col)
    return materialize_as_parquet(
        map_partitions(
            pairs.select("a", "b", "first", "second"),
            verify_batches,
            "a binary, b binary",
        )
    )
