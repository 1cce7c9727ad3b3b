"""Influence of accounts in a network of replies."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.operators.relational import BROADCAST_ROWS
from skein.session import ensure_checkpoint_dir


class InfluenceDidNotSettle(RuntimeError):
    """Raised when the rounds reach their limit before the tolerance."""


def account_influence(posts: DataFrame, user_col: str = "userid", to_col: str = "in_reply_to_userid",
                      id_col: str = "tweetid", damping: float = 0.85, tolerance: float = 4e-5,
                      max_rounds: int = 300) -> DataFrame:
    """``(userid, influence, replies)``: weighted PageRank of accounts, 1 on average.

    An account passes ``damping`` of its influence on to the accounts it
    replies to, in proportion to its replies; accounts that reply to nobody
    pass theirs to everyone.  Replies to oneself do not count.

    What comes to everyone alike only scales the result, so the rounds follow
    the replies alone: round k adds what arrives over chains of k replies.
    The sums of the last two thirds of the rounds bound all later ones from
    both sides, account by account, which tells when the relative error is
    below ``tolerance`` and gives the rest without running it.
    """
    spark = posts.sparkSession
    ensure_checkpoint_dir(spark)
    # The rounds know accounts by number: names would be most of what they move.
    accounts = (posts.select(F.explode(F.array(user_col, to_col)).alias("userid"))
                     .filter(F.col("userid").isNotNull()).distinct()
                     .withColumn("account", F.monotonically_increasing_id()).checkpoint())
    few = accounts.count() <= BROADCAST_ROWS
    replies = (posts.filter(F.col(to_col) != F.col(user_col))
                    .groupBy(F.col(user_col).alias("_from"), F.col(to_col).alias("_to"))
                    .agg(F.count_distinct(id_col).alias("n")))
    links = (replies.join(accounts.select(F.col("userid").alias("_from"), F.col("account").alias("source")), "_from")
                    .join(accounts.select(F.col("userid").alias("_to"), F.col("account").alias("target")), "_to")
                    .select("source", "target", "n").checkpoint())
    sent = links.groupBy("source").agg(F.sum("n").alias("sent"))
    # Kept where each round looks for them, so that only gains move.
    shares = (links.join(sent, "source")
                   .select("source", "target", (damping * F.col("n") / F.col("sent")).alias("share"))
                   .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "source")
                   .sortWithinPartitions("source").persist(StorageLevel.MEMORY_AND_DISK))

    def arriving(weight: Column, links: DataFrame) -> DataFrame:
        return links.groupBy("target").agg(F.sum(weight).alias("gain")).checkpoint()

    rounds = [arriving(F.col("share"), shares)]
    while True:
        if len(rounds) % 3 == 0:
            sums = _sums(rounds).checkpoint()
            ratio = F.when(F.col("before") > 0, F.col("now") / F.col("before"))
            low, high, weight = sums.agg(F.min(ratio), F.max(ratio),
                                         F.max(F.col("now") / (1 + F.col("total")))).first()
            low, high, weight = low or 0.0, high or 0.0, weight or 0.0
            if high < 1:
                least, most = low / (1 - low), high / (1 - high)
                if weight * (most - least) / 2 <= tolerance:
                    break
        if len(rounds) >= max_rounds:
            raise InfluenceDidNotSettle(f"not within {tolerance} after {max_rounds} rounds")
        passed = rounds[-1].select(F.col("target").alias("source"), "gain")
        rounds.append(arriving(F.col("share") * F.col("gain"),
                               shares.join(F.broadcast(passed) if few else passed.hint("merge"), "source")))
    shares.unpersist()

    received = links.groupBy(F.col("target").alias("account")).agg(F.sum("n").alias("replies"))
    gained = sums.select(F.col("target").alias("account"),
                         (F.col("total") + F.col("now") * (least + most) / 2).alias("gain"))
    raw = (accounts.join(gained, "account", "left").join(received, "account", "left")
                   .select("userid", (1 + F.coalesce("gain", F.lit(0.0))).alias("raw"),
                           F.coalesce("replies", F.lit(0)).alias("replies"))).checkpoint()
    mean = raw.agg(F.avg("raw")).first()[0] or 1.0
    return raw.select("userid", (F.col("raw") / mean).alias("influence"), "replies")


def _sums(rounds: list[DataFrame]) -> DataFrame:
    """Per account the gains of all rounds, of the middle third and of the last third."""
    third = len(rounds) // 3
    parts = [gains.withColumn("third", F.lit(number // third)) for number, gains in enumerate(rounds)]
    return reduce(DataFrame.unionByName, parts).groupBy("target").agg(
        F.sum("gain").alias("total"),
        F.sum(F.when(F.col("third") == 1, F.col("gain")).otherwise(0.0)).alias("before"),
        F.sum(F.when(F.col("third") == 2, F.col("gain")).otherwise(0.0)).alias("now"))
