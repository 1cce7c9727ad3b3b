"""Closed tours over a symmetric weighted graph: costs and the best tour per plan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.operators.relational import lookup_join


def undirected_edges(edges: DataFrame) -> DataFrame:
    """Edges keyed by (least, greatest) endpoint; repeated rows count once."""
    return (edges.select(F.least("a", "b").alias("x"), F.greatest("a", "b").alias("y"), "weight")
                 .filter(F.col("x") != F.col("y"))
                 .dropDuplicates(["x", "y"]))


def route_legs(routes: DataFrame, stops: str = "stops") -> DataFrame:
    """One row per leg, including the return leg: ``(route_id, group_id, n_legs, src, dst)``.

    Legs are generated inside each route row.  A null or empty route yields
    one row with a null leg, so every route survives to the cost step.
    """
    arr = F.col(stops)
    n = F.size(arr)
    legs = F.transform(F.sequence(F.lit(0), n - 1),
                       lambda i: F.struct(F.get(arr, i).alias("src"),
                                          F.get(arr, F.pmod(i + 1, n)).alias("dst")))
    legs = F.when(arr.isNotNull() & (n > 0), legs)
    return routes.select("group_id", "route_id", F.explode_outer(legs).alias("leg")).select(
        "group_id", "route_id", F.col("leg.src").alias("src"), F.col("leg.dst").alias("dst"))


def route_costs(routes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(group_id, route_id, cost)`` for every route.

    cost sums the legs' weights and is null when any leg has no edge: a
    missing pair, an unknown city, a null stop, a leg from a city to itself,
    or a null or empty route.  A busy city pair is looked up in a broadcast,
    whatever the size of the edge table; legs are summed per route with partial aggregation.
    """
    legs = route_legs(routes)
    e = undirected_edges(edges)
    keyed = legs.select("group_id", "route_id",
                        F.when(F.col("src") != F.col("dst"), F.least("src", "dst")).alias("x"),
                        F.when(F.col("src") != F.col("dst"), F.greatest("src", "dst")).alias("y"))
    weighted = lookup_join(keyed, e, ["x", "y"], "left")
    per_route = weighted.groupBy("group_id", "route_id").agg(
        F.sum("weight").alias("_total"), F.count("weight").alias("_found"),
        F.count(F.lit(1)).alias("_legs"), F.count("x").alias("_keyed"))
    complete = (F.col("_found") == F.col("_legs")) & (F.col("_keyed") == F.col("_legs"))
    return per_route.select("group_id", "route_id",
                            F.when(complete, F.col("_total")).cast("long").alias("cost"))


def cheapest_routes(costs: DataFrame) -> DataFrame:
    """Lowest non-null cost per group, ties to the smallest route id."""
    best = (costs.filter(F.col("cost").isNotNull())
                 .groupBy("group_id").agg(F.min(F.struct("cost", "route_id")).alias("_b")))
    return best.select("group_id", F.col("_b.route_id").alias("route_id"),
                       F.col("_b.cost").alias("cost"))
