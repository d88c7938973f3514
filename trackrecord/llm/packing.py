"""Pack token pieces into training sequences with minimal padding.

Spark computes a histogram of piece lengths, ``patterns`` builds a packing plan from it, and each piece is assigned
a position based on its rank among pieces of the same length. Only the histogram and the plan, whose sizes depend on
the sequence length, need to fit in a single process.
"""

from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackrecord.llm.arrays import group_offsets
from trackrecord.llm.documents import unique_column_name
from trackrecord.llm.patterns import Plan, plan_sequences
from trackrecord.llm.tokens import tokenize_into_pieces
from trackrecord.session import get_shuffle_partitions
from trackrecord.sources.scratch import materialize

MAX_TOKENS = 4096
END_ID = 1

_BUCKETS_PER_TASK = 4


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int = MAX_TOKENS,
    end_id: int = END_ID,
    with_ids: bool = True,
) -> DataFrame:
    """Run ``tokenize_into_pieces`` and ``pack_pieces`` on ``docs``. Token ids are omitted if ``with_ids`` is false."""
    pieces_df = tokenize_into_pieces(docs, tokenizer_path, max_tokens, end_id)
    return pack_pieces(pieces_df if with_ids else pieces_df.drop("ids"), max_tokens)


def pack_pieces(pieces_df: DataFrame, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``. Each ``length`` must be between 1 and ``max_tokens``.

    Sequences are numbered from 0 and have no gaps. Every row gets its own position, including duplicates. Pieces of
    equal length are interchangeable, so their assignment depends on the input order. Existing ``sequence_id`` and
    ``offset`` columns are replaced, other columns are preserved, and empty input produces an empty result.
    """
    row_id_col, salt_col, start_rank_col, placement_col = (
        unique_column_name(pieces_df, name)
        for name in ("row", "lane", "first", "place")
    )
    pieces_df = materialize(
        pieces_df.withColumn(row_id_col, F.monotonically_increasing_id())
    )
    histogram = np.zeros(max_tokens + 1, np.int64)
    valid_length = F.when(F.col("length").between(1, max_tokens), F.col("length"))
    for length, count in pieces_df.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"{count} pieces have no length from 1 to {max_tokens}")
        histogram[length] = count

    # Salt lengths with a large share of the tokens or rows, such as full-length pieces, to avoid skew when ranking.
    token_counts = histogram * np.arange(max_tokens + 1)
    length = F.col("length").cast("int")
    share = np.maximum(
        histogram / max(1, histogram.sum()), token_counts / max(1, token_counts.sum())
    )
    salts_per_length = (
        share * _BUCKETS_PER_TASK * get_shuffle_partitions(pieces_df.sparkSession)
    ).astype(np.int64) + 1
    pieces_df = pieces_df.withColumn(
        salt_col, F.pmod(F.xxhash64(row_id_col), F.lit(salts_per_length)[length])
    )
    bucket_counts_df = pieces_df.groupBy("length", salt_col).count()
    preceding_rows = F.sum("count").over(
        Window.partitionBy("length").orderBy(salt_col)
    ) - F.col("count")
    start_ranks_df = bucket_counts_df.select(
        "length",
        salt_col,
        (F.lit(group_offsets(histogram))[length] + preceding_rows).alias(
            start_rank_col
        ),
    )
    rank = (
        F.col(start_rank_col)
        + F.row_number().over(
            Window.partitionBy("length", salt_col).orderBy(row_id_col)
        )
        - 1
    )

    packed_df = pieces_df.join(start_ranks_df, ["length", salt_col]).withColumn(
        placement_col, rank
    )
    packed_df = packed_df.withColumn(
        placement_col,
        _build_placement_fn(plan_sequences(histogram), histogram)(placement_col),
    )
    passthrough_cols = [
        packed_df[f"`{name}`"]
        for name in pieces_df.drop(
            row_id_col, salt_col, "sequence_id", "offset"
        ).columns
    ]
    return packed_df.select(*passthrough_cols, f"{placement_col}.*")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces by ``sequence_id`` into concatenated ``ids`` and per-piece ``doc_ids`` and ``offsets``.

    Null ids and duplicate documents are preserved, and a long document spans several sequences. Other columns
    are ignored, and empty input produces an empty result.
    """
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    )
    return sequences_df.toDF("sequence_id", "parts").selectExpr(
        "sequence_id",
        "flatten(parts.ids) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


def _build_placement_fn(plan: Plan, histogram: np.ndarray) -> Callable[[str], Column]:
    """Build a UDF that maps a piece's global rank, by ascending length, to its ``sequence_id`` and ``offset``.

    Each length in each pattern is allocated a range of ranks, which is distributed across the pattern's sequences.
    """
    start_ranks = group_offsets(histogram)
    assigned_counts = Counter()
    slots = []
    start_sequence_id = 0
    for pattern, num_sequences in plan:
        offset = 0
        for length, count in pattern:
            slots.append(
                (
                    start_ranks[length] + assigned_counts[length],
                    start_sequence_id,
                    offset,
                    length,
                    count,
                )
            )
            assigned_counts[length] += count * num_sequences
            offset += count * length
        start_sequence_id += num_sequences
    slot_table = np.array(sorted(slots), np.int64).reshape(-1, 5)

    @F.arrow_udf("sequence_id long, offset long")
    def assign_positions(ranks: pa.Array) -> pa.Array:
        ranks = ranks.to_numpy()
        start_rank, sequence_id, offset, length, count = slot_table[
            np.searchsorted(slot_table[:, 0], ranks, "right") - 1
        ].T
        sequence_index, piece_index = np.divmod(ranks - start_rank, count)
        return pa.StructArray.from_arrays(
            [sequence_id + sequence_index, offset + piece_index * length],
            ["sequence_id", "offset"],
        )

    return assign_positions
