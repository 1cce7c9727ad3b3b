"""Splits and ranks stay exact when rows carry more than their key, and batches and streams lose nothing."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from skein.operators.bayes import ordered_split
from skein.operators.learning import random_split
from skein.operators.relational import global_rank
from skein.plans import posts, retail, streams


def _wide(spark, n=100_000):
    return spark.range(n).select(((F.col("id") * 7919) % n).alias("key"),
                                 F.repeat(F.col("id").cast("string"), 9).alias("text"))


def test_rank_of_many_wide_rows(spark):
    ranked = global_rank(_wide(spark), [F.col("key")], partitions=13)
    assert ranked.filter(F.col("rank") != F.col("key") + 1).count() == 0


def test_split_sizes_are_exact(spark):
    split = ordered_split(_wide(spark), "key", 0.8)
    assert split.filter((F.col("split") == "train") != (F.col("key") < 80_000)).count() == 0
    chosen = random_split(_wide(spark), "key", 0.3, seed=4).filter("split = 'test'")
    assert chosen.count() == 30_000
    assert chosen.exceptAll(random_split(_wide(spark), "key", 0.3, seed=4).filter("split = 'test'")).count() == 0


def test_split_of_few_rows(spark):
    assert ordered_split(_wide(spark, 1), "key", 0.8).first()["split"] == "test"
    assert ordered_split(_wide(spark, 4).limit(0), "key", 0.8).count() == 0


def test_streams_read_folders_of_files(spark, sf_small, scratch):
    folder = f"{scratch}/folder-posts/posts.parquet"
    os.makedirs(folder)
    table = pq.read_table(f"{sf_small}/posts.parquet")
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), f"{folder}/part-0.parquet")
    home = os.path.dirname(folder)
    first = streams.stream_reply_counts(spark, home).count()
    pq.write_table(table.slice(half), f"{folder}/part-1.parquet")
    counts = streams.stream_reply_counts(spark, home)
    whole = streams.stream_reply_counts(spark, sf_small)
    assert 0 < first < counts.count() == whole.count()
    assert counts.exceptAll(whole).count() == 0


def test_second_batch_is_appended_once(spark, sf_small, scratch):
    home = f"{scratch}/batches"
    os.makedirs(home)
    orders = pq.read_table(f"{sf_small}/retail_orders.parquet")
    orders = orders.filter(pc.equal(orders["type"], "order"))
    for rows, total in ((orders.slice(0, 10), 10), (orders.slice(10, 30), 40)):
        pq.write_table(rows, f"{home}/retail_orders.parquet")
        assert retail.retail_orders_append(spark, home).count() == total
        assert retail.retail_orders_append(spark, home).count() == total


def test_ingest_without_a_valid_row(spark, sf_small, scratch):
    source = f"{scratch}/invalid.parquet"
    (spark.read.parquet(f"{sf_small}/posts.parquet").limit(5)
     .withColumn("in_reply_to_tweetid", F.lit("None")).write.parquet(source))
    assert posts.ingest_posts(spark, source, f"{scratch}/invalid-out").count() == 0
    assert posts.read_quarantine(spark, f"{scratch}/invalid-out").count() > 0
