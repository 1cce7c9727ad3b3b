"""Joins with a lookup table when a few keys hold most rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skein.operators import graph
from skein.operators import relational as rel


@pytest.fixture
def skewed(spark):
    """Nine tenths of the rows share key 0; key 7 is missing from the table, one key is null."""
    key = F.when(F.col("id") % 10 > 0, 0).when(F.col("id") == 10, None).otherwise(F.col("id") % 70 / 10)
    rows = spark.range(2000).select("id", key.cast("int").alias("key"))
    table = spark.createDataFrame([(k, f"v{k}", 1800 if k == 0 else 30) for k in range(6)],
                                  "key int, value string, n int")
    return rows, table


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("frequency", [None, "n"])
def test_lookup_join_equals_plain_join(skewed, how, frequency, monkeypatch):
    rows, table = skewed
    monkeypatch.setattr(rel, "HOT_KEYS", 4)
    want = sorted(rows.join(table, "key", how).collect(), key=lambda r: r.id)
    for most in (0, 100):
        got = rel.lookup_join(rows, table, ["key"], how, frequency, broadcast_rows=most)
        assert sorted(got.collect(), key=lambda r: r.id) == want


def test_hot_key_stays_out_of_the_shuffle(skewed, monkeypatch):
    """The rows of the frequent key keep their partitions; no task gets them all."""
    rows, table = skewed
    monkeypatch.setattr(rel, "HOT_KEYS", 4)
    joined = rel.lookup_join(rows.repartition(8), table, ["key"], broadcast_rows=0)
    hot = joined.filter("key = 0").groupBy(F.spark_partition_id()).count().collect()
    assert len(hot) == 8 and max(r["count"] for r in hot) < 400


def test_components_with_a_hub_in_a_large_table(spark, monkeypatch):
    """One node with most links, and a chain, labelled without broadcasting all nodes."""
    monkeypatch.setattr(rel, "HOT_KEYS", 4)
    monkeypatch.setattr(rel.lookup_join, "__defaults__", ("inner", None, None, 0))
    links = [(5, n) for n in range(100, 400)] + [(n, n + 1) for n in range(1000, 1020)]
    labels = dict(tuple(r) for r in graph.component_labels(
        spark.createDataFrame(links, "u bigint, v bigint")).collect())
    assert labels == {n: 5 for n in range(100, 400)} | {n: 1000 for n in range(1001, 1021)}
