"""Distributed matrices with one row per time series and one column per timestamp.

The number of series is unbounded. Only a single series, bounded by the number of timestamps, must fit in a task.
"""

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackrecord.operators.joins import join_lookup
from trackrecord.operators.keyed import with_rank
from trackrecord.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_BLOCK_CELLS = 4_000_000


@dataclass(frozen=True)
class SeriesMatrix:
    """A sparse matrix. ``rows`` holds a key, column indices (``columns``) and ``values``. Missing cells are 0."""

    rows: DataFrame
    width: int

    @classmethod
    def of(cls, df: DataFrame, key_col: str, value_col: str) -> "SeriesMatrix":
        """Build a matrix from ``df`` with one row per ``key_col`` value and one column per distinct ``ts``."""
        ts_index = materialize(
            with_rank(df.select("ts").distinct(), [], ["ts"]).select("ts", "rank")
        )
        indexed = join_lookup(df, ts_index, ["ts"])
        rows = indexed.groupBy(key_col).agg(
            F.collect_list(F.struct("rank", value_col)).alias("cells")
        )
        return cls(
            rows.selectExpr(
                key_col, "cells.rank AS columns", f"cells.{value_col} AS values"
            ),
            ts_index.count(),
        )

    def sum_over_blocks(self, func: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Sum ``func`` over blocks of centred rows. Its output shape must not depend on the number of rows."""
        width = self.width

        def sum_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            partial_sum = sum(
                func(block) for _, block in centred_blocks(batches, width)
            )
            if isinstance(partial_sum, np.ndarray):
                yield pd.DataFrame(
                    {"line": range(len(partial_sum)), "values": list(partial_sum)}
                )

        partial_sums = self.rows.mapInPandas(
            sum_partition, "line long, values array<double>"
        )
        cells = partial_sums.select(
            "line", F.posexplode("values").alias("column", "value")
        ).groupBy("line", "column")
        totals = cells.agg(F.sum("value").alias("value")).toArrow().to_pandas()
        return totals.pivot(index="line", columns="column", values="value").to_numpy()


def centred_block(pdf: pd.DataFrame, width: int) -> np.ndarray:
    """Convert sparse matrix rows to a dense array and subtract each row's mean."""
    block = np.zeros((len(pdf), width))
    for row, columns, values in zip(block, pdf["columns"], pdf["values"]):
        row[columns] = values
    return block - block.mean(axis=1, keepdims=True)


def centred_blocks(
    batches: Iterator[pd.DataFrame], width: int
) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Yield a partition's matrix rows in chunks of bounded size, each paired with its ``centred_block``."""
    chunk_size = max(_MAX_BLOCK_CELLS // width, 1)
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            chunk = batch.iloc[start : start + chunk_size]
            yield chunk, centred_block(chunk, width)
