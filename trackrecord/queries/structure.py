"""Queries over the dependency graph of crypto portfolios and their constituent models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from trackrecord.markets import CRYPTO
from trackrecord.queries import sql_terms as sql
from trackrecord.queries.defaults import AS_OF
from trackrecord.reports import structure
from trackrecord.sources.tables import Tables

_GRAPH = f"""
WITH RECURSIVE latest AS MATERIALIZED (
    SELECT * FROM {sql.submissions("crypto")} WHERE ts <= {sql.T}
    QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY ts DESC, seq DESC) = 1),
links AS MATERIALIZED (SELECT model_id, symbol AS child_id, pos AS weight FROM {sql.explode_nonzero_entries("latest", "weights")}),
reach AS (
    SELECT model_id, child_id AS member_id FROM links
    UNION SELECT reach.model_id, child_id FROM reach JOIN links ON links.model_id = member_id),
circular AS (
    SELECT DISTINCT model_id FROM reach WHERE member_id IN (SELECT model_id FROM reach WHERE model_id = member_id)),
walks AS (
    SELECT model_id, child_id AS member_id, weight, 1 AS depth FROM links ANTI JOIN circular USING (model_id)
    UNION ALL
    SELECT walks.model_id, child_id, walks.weight * links.weight, depth + 1
    FROM walks JOIN links ON links.model_id = member_id)"""


def _build_portfolio_graph(
    spark: SparkSession, data_dir: str, clock: datetime
) -> structure.PortfolioGraph:
    return structure.PortfolioGraph(
        Tables(spark, data_dir, CRYPTO).submissions(), clock
    )


def portfolio_look_through(
    spark: SparkSession, data_dir: str, clock: datetime = AS_OF
) -> DataFrame:
    """Resolve portfolios to their underlying coin holdings at any depth. Circular ones are reported and excluded."""
    return _build_portfolio_graph(spark, data_dir, clock).final_holdings()


PORTFOLIO_LOOK_THROUGH_SQL = f"""
{_GRAPH}
SELECT part.model_id, symbol, coalesce(sum(pos) FILTER (depth = 0), 0) AS own, sum(weight * pos) AS pos
FROM (SELECT * FROM walks UNION ALL SELECT DISTINCT model_id, model_id, 1, 0 FROM walks) part
JOIN {sql.explode_nonzero_entries("latest")} held ON held.model_id = member_id GROUP BY ALL
"""


def circular_portfolios(
    spark: SparkSession, data_dir: str, clock: datetime = AS_OF
) -> DataFrame:
    """Find all portfolios that cannot be resolved because their dependencies lead to a cycle."""
    return _build_portfolio_graph(spark, data_dir, clock).circular_models()


CIRCULAR_PORTFOLIOS_SQL = f"{_GRAPH} SELECT * FROM circular"


def portfolio_effective_weights(
    spark: SparkSession, data_dir: str, clock: datetime = AS_OF
) -> DataFrame:
    """Compute the total weight of every model that a portfolio depends on, directly or transitively."""
    return _build_portfolio_graph(spark, data_dir, clock).effective_weights()


PORTFOLIO_EFFECTIVE_WEIGHTS_SQL = f"""
{_GRAPH}
SELECT model_id, member_id, sum(weight) AS weight, count(*) AS paths, min(depth) AS min_depth, max(depth) AS max_depth
FROM walks GROUP BY ALL
"""


def portfolio_nesting_levels(
    spark: SparkSession, data_dir: str, clock: datetime = AS_OF
) -> DataFrame:
    """Return each model's height in the dependency graph and whether it is part of a cycle."""
    return _build_portfolio_graph(spark, data_dir, clock).nesting_levels()


PORTFOLIO_NESTING_LEVELS_SQL = f"""
{_GRAPH}
SELECT name AS model_id, name IN (SELECT model_id FROM latest) AS known,
       (SELECT count(*) FROM links WHERE links.model_id = name) AS children,
       name IN (SELECT model_id FROM reach WHERE model_id = member_id) AS on_cycle,
       CASE WHEN name NOT IN (SELECT model_id FROM circular)
            THEN (SELECT coalesce(max(depth), 0) FROM walks WHERE walks.model_id = name) END AS height
FROM (SELECT model_id AS name FROM latest UNION SELECT child_id FROM links)
"""


def stale_child_impact(
    spark: SparkSession, data_dir: str, clock: datetime = AS_OF
) -> DataFrame:
    """Find active portfolios that depend, at any depth, on models that the job treats as holding no positions."""
    return _build_portfolio_graph(spark, data_dir, clock).stale_members(CRYPTO)


STALE_CHILD_IMPACT_SQL = f"""
{_GRAPH},
live AS (SELECT model_id FROM latest WHERE ts >= {sql.T} - INTERVAL 1 DAY AND model_id NOT LIKE 'portfolio:%'),
live_links AS MATERIALIZED (SELECT * FROM links SEMI JOIN live USING (model_id)),
trails AS (
    SELECT model_id, child_id AS member_id, 1 AS depth FROM live_links
    UNION
    SELECT trails.model_id, child_id, depth + 1 FROM trails JOIN live_links ON live_links.model_id = member_id
    WHERE depth < (SELECT count(DISTINCT model_id) FROM live_links))
SELECT model_id, count(DISTINCT member_id) AS dead_members, min(depth) AS distance,
       first(member_id ORDER BY depth, member_id) AS nearest_id
FROM trails WHERE member_id NOT IN (SELECT model_id FROM live) GROUP BY ALL
"""


def portfolio_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group models into families, the connected components of the portfolio weight graph."""
    return structure.portfolio_families(Tables(spark, data_dir, CRYPTO).submissions())


PORTFOLIO_FAMILIES_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT model_id, symbol FROM {sql.explode_nonzero_entries(sql.snapshots("crypto"), "weights")}),
ties AS MATERIALIZED (SELECT model_id AS name, symbol AS other FROM links UNION SELECT symbol, model_id FROM links),
kin AS (
    SELECT name AS model_id, name AS other
    FROM (SELECT name FROM ties UNION SELECT model_id FROM {sql.submissions("crypto")})
    UNION SELECT model_id, ties.other FROM kin JOIN ties ON ties.name = kin.other)
SELECT model_id, min(other) AS family_id, count(*) AS members FROM kin GROUP BY ALL
"""
