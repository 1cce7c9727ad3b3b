"""Delivery-route jobs: cost every candidate tour, pick the best per plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skein.operators import routes as ops
from skein.sources.tables import read_table


def route_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost of every candidate closed tour, return leg included."""
    return ops.route_costs(read_table(spark, data_dir, "route_plans"),
                           read_table(spark, data_dir, "route_edges"))


def cheapest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lowest-cost tour of each delivery plan."""
    return ops.cheapest_routes(route_costs(spark, data_dir))


_COSTS_CTE = """
e AS (
  SELECT DISTINCT least(a, b) AS x, greatest(a, b) AS y, weight FROM route_edges WHERE a <> b
), legs AS (
  SELECT route_id, stops[i] AS f, stops[i % len(stops) + 1] AS t
  FROM (SELECT route_id, stops, unnest(range(1, len(stops) + 1)) AS i
        FROM route_plans WHERE len(stops) > 0)
), c AS (
  SELECT legs.route_id,
         CASE WHEN count(e.weight) = count(*) THEN sum(e.weight) END AS cost
  FROM legs LEFT JOIN e ON legs.f IS NOT NULL AND legs.t IS NOT NULL AND legs.f <> legs.t
       AND e.x = least(legs.f, legs.t) AND e.y = greatest(legs.f, legs.t)
  GROUP BY legs.route_id
), costs AS (
  SELECT p.group_id, p.route_id, CAST(c.cost AS BIGINT) AS cost
  FROM route_plans p LEFT JOIN c ON p.route_id = c.route_id
)"""

ROUTE_COSTS_SQL = "WITH " + _COSTS_CTE + " SELECT group_id, route_id, cost FROM costs"

CHEAPEST_ROUTES_SQL = "WITH " + _COSTS_CTE + """
SELECT group_id, route_id, cost FROM (
  SELECT *, row_number() OVER (PARTITION BY group_id ORDER BY cost, route_id) AS rn
  FROM costs WHERE cost IS NOT NULL) WHERE rn = 1
"""
