"""Count co-occurrences of symbol pairs in baskets."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackrecord.operators.joins import join_lookup
from trackrecord.session import get_shuffle_partitions
from trackrecord.sources.scratch import materialize

# The maximum basket size for which pairs are enumerated directly.
NARROW = 64

# The approximate number of symbols per side, and of baskets, in one matrix multiplication.
TILE_SYMBOLS = 512
TILE_BASKETS = 4096


def frequent_pairs(items: DataFrame, min_count: float) -> DataFrame:
    """Return the pairs ``symbol_a`` < ``symbol_b`` found in at least ``min_count`` baskets, with the exact ``count``.

    ``items`` must have distinct ``basket`` and ``symbol`` rows, and is scanned twice. Infrequent symbols cannot be in
    a frequent pair, so they are pruned first. Baskets that are still wide after pruning are counted in batches by
    matrix multiplication, because exploding their pairs would produce too many rows.
    """
    frequent_symbols = materialize(
        items.groupBy("symbol")
        .count()
        .where(F.col("count") >= min_count)
        .select("symbol")
    )
    grouped = join_lookup(items, frequent_symbols, ["symbol"]).groupBy("basket")
    baskets = materialize(
        grouped.agg(F.sort_array(F.collect_list("symbol")).alias("symbols"))
    )
    wide_baskets = baskets.where(F.size("symbols") > NARROW)
    counts = _count_pairs_by_enumeration(baskets.where(F.size("symbols") <= NARROW))
    if num_wide := wide_baskets.count():
        num_tiles = math.ceil(frequent_symbols.count() / TILE_SYMBOLS)
        num_batches = math.ceil(num_wide / TILE_BASKETS)
        counts = counts.unionByName(
            _count_pairs_by_matmul(wide_baskets, num_tiles, num_batches)
        )
    totals = counts.groupBy("symbol_a", "symbol_b").agg(F.sum("count").alias("count"))
    return totals.where(F.col("count") >= min_count)


def _count_pairs_by_enumeration(baskets: DataFrame) -> DataFrame:
    """Explode each distinct basket into symbol pairs, weighted by the number of identical baskets."""
    basket_counts = baskets.groupBy("symbols").count()
    basket_counts = basket_counts.repartition(
        get_shuffle_partitions(baskets.sparkSession), "symbols", "count"
    )
    exploded = basket_counts.select(
        "*", F.posexplode("symbols").alias("index", "symbol_a")
    )
    following_symbols = F.slice("symbols", F.col("index") + 2, NARROW)
    return exploded.select(
        "symbol_a", F.explode(following_symbols).alias("symbol_b"), "count"
    )


def _count_pairs_by_matmul(
    baskets: DataFrame, num_tiles: int, num_batches: int
) -> DataFrame:
    """Count pairs per batch of baskets. Symbols are hashed to tiles, and each group multiplies one pair of tiles."""

    def multiply_tiles(key: tuple, items: pd.DataFrame) -> pd.DataFrame:
        left_tile, right_tile, _ = key
        rows, _ = pd.factorize(items["basket"])
        columns, symbols = pd.factorize(items["symbol"])
        incidence = np.zeros((rows.max() + 1, len(symbols)), np.float32)
        incidence[rows, columns] = 1
        left, right = (
            np.unique(columns[items["tile"] == tile])
            for tile in (left_tile, right_tile)
        )
        counts = incidence[:, left].T @ incidence[:, right]
        a, b = np.nonzero(np.triu(counts, 1) if left_tile == right_tile else counts)
        return pd.DataFrame(
            {
                "a": symbols[left[a]],
                "b": symbols[right[b]],
                "count": counts[a, b].astype(np.int64),
            }
        )

    items = baskets.select("basket", F.explode("symbols").alias("symbol"))
    items = items.withColumn("tile", F.pmod(F.xxhash64("symbol"), F.lit(num_tiles)))
    tile_pairs = items.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(num_tiles - 1)))
    ).groupBy(
        F.least("tile", "other"),
        F.greatest("tile", "other"),
        F.pmod(F.xxhash64("basket"), F.lit(num_batches)),
    )
    pair_counts = tile_pairs.applyInPandas(
        multiply_tiles, "a string, b string, count long"
    )
    return pair_counts.selectExpr(
        "least(a, b) AS symbol_a", "greatest(a, b) AS symbol_b", "count"
    )
