"""Route costs and the cheapest route per plan."""

from __future__ import annotations

import pytest
from oracle import check_against_sql

from skein.operators import routes as ops
from skein.plans import routes as plans

CASES = [
    (plans.route_costs, plans.ROUTE_COSTS_SQL),
    (plans.cheapest_routes, plans.CHEAPEST_ROUTES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_small(spark, sf_small, job, sql):
    check_against_sql(job(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd_dir, job, sql):
    check_against_sql(job(spark, odd_dir), odd_dir, sql)


def test_worked_example(spark):
    edges = spark.createDataFrame([(0, 1, 1), (1, 2, 2), (2, 3, 3), (0, 3, 4), (0, 2, 5),
                                   (1, 3, 6), (1, 3, 6)], "a bigint, b bigint, weight bigint")
    routes = spark.createDataFrame(
        [(1, 1, [0, 1, 2, 3]), (1, 2, [0, 2, 1, 3]), (1, 3, [0, 1, 9]), (2, 4, [0]),
         (2, 5, []), (2, 6, None), (2, 7, [0, None, 1]), (2, 8, [0, 1, 1, 2]), (3, 9, [3, 2])],
        "group_id bigint, route_id bigint, stops array<bigint>")
    costs = {r.route_id: r.cost for r in ops.route_costs(routes, edges).collect()}
    assert costs == {1: 10, 2: 17, 3: None, 4: None, 5: None, 6: None, 7: None, 8: None, 9: 6}
    best = {r.group_id: (r.route_id, r.cost)
            for r in ops.cheapest_routes(ops.route_costs(routes, edges)).collect()}
    assert best == {1: (1, 10), 3: (9, 6)}
