"""Helpers for selecting document columns and joining operator results back to the input rows.

A document table has ``doc_id`` and ``text`` columns, both nullable. It may contain duplicate ids, duplicate rows
and additional columns with arbitrary names.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackrecord.operators.components import connected_components
from trackrecord.operators.joins import join_lookup


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``doc_id``, ``text_or_empty()`` and ``extra_cols`` to avoid name collisions with operator columns."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty(), *extra_cols
    )


def row_key() -> Column:
    """Return a 128-bit digest of ``doc_id`` and ``text``, treating nulls as empty strings."""
    return F.unhex(
        F.md5(
            F.concat(
                F.coalesce(F.col("doc_id").cast("string"), F.lit("")),
                F.lit(":"),
                text_or_empty(),
            )
        )
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_component_id(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``doc_id`` among rows whose ``node_col`` is equal or connected by ``edges``.

    It is null only if every id in the component is null. Also adds ``root``, the component's minimum node.
    ``df`` is scanned twice.
    """
    with_roots = join_lookup(
        df, connected_components(edges).toDF(node_col, "root"), [node_col], "left"
    )
    with_roots = with_roots.withColumn("root", F.coalesce("root", node_col))
    components = with_roots.groupBy("root").agg(
        F.min("doc_id").alias("component_id"), F.count("*").alias("members")
    )
    labeled = join_lookup(
        with_roots, components.filter("members > 1").drop("members"), ["root"], "left"
    )
    return labeled.select(
        *df.columns, "root", F.coalesce("component_id", "doc_id").alias("component_id")
    )
