"""Mix sources to target weights by Sainte-Laguë apportionment.

Each source's documents are put in seeded order and their words laid end to
end.  The mix is cut in blocks of equally many words; every output shard gets
a whole number of blocks from each source, awarded by highest quotients, and
reads them from where the shard before it stopped, starting over when the
source is used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
ADDED = ("source_size", "target", "taken", "first_shard")


def word_count(text: Column) -> Column:
    """Words of a text as a long; none for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def target_words(sources: DataFrame, weights: tuple[int, ...] = (5, 2, 1),
                 most_repeats: int = 3) -> DataFrame:
    """Add ``target`` to one row per source ``(lane, source_size)``.

    Weights are dealt to the sources in order of ``lane``, over and over.  The
    targets share the total size by weight; none exceeds ``most_repeats``
    times its source, and what is above is shared out again by weight.  With
    sources sorted by how soon they fill up, the words per unit of weight left
    for the others peak where the last full source has been set aside.
    """
    by_lane = Window.orderBy("lane")
    whole = Window.partitionBy()
    before = Window.orderBy("fills_at", "lane").rowsBetween(Window.unboundedPreceding, -1)
    most = F.col("source_size") * most_repeats
    return (
        sources
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                           (F.row_number().over(by_lane) - 1) % len(weights) + 1))
        .withColumn("fills_at", most / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(whole) - F.coalesce(F.sum(most).over(before), F.lit(0)))
                    / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
        .withColumn("target", F.least(most.cast("double"),
                                      F.col("weight") * F.max("level").over(whole)))
        .select(*sources.columns, "target"))


def shard_quotas(targets: DataFrame, block_words: int, shards: int) -> DataFrame:
    """Blocks of each source that the first 1, 2, ... shards take: ``(lane, blocks)``.

    ``blocks`` is an array with one running total per shard.  Sainte-Laguë
    gives seat k of a source the quotient target / (2k - 1).  Awards never
    shrink as the number of seats grows, so differences of the totals are the
    shards' own whole quotas.  All but a few seats per source follow from
    rounding; only the last ones are ranked.
    """
    whole = Window.partitionBy()
    seats = F.round(F.sum("target").over(whole) / block_words).cast("long")
    share = F.col("target") / F.greatest(F.sum("target").over(whole), F.lit(1.0))
    each = (targets
            .select("lane", "target", share.alias("share"), seats.alias("all_seats"),
                    F.count("*").over(whole).alias("n"))
            .withColumn("shard", F.explode(F.sequence(F.lit(1), F.lit(shards))))
            .withColumn("seats", F.floor(F.col("all_seats") * F.col("shard") / shards)))
    rounded = lambda seats: F.greatest(F.floor(F.col("share") * seats + 0.5), F.lit(0))
    sure = (each.withColumn("sure", rounded(F.col("seats") - F.col("n") / 2))
            .withColumn("open", F.col("seats") - F.sum("sure").over(Window.partitionBy("shard"))))
    ranked = (sure
              .withColumn("seat", F.explode(F.sequence(
                  F.col("sure"), rounded(F.col("seats") + F.col("n") / 2) + 1)))
              .withColumn("sure_seat", F.col("seat") == F.col("sure"))
              .withColumn("rank", F.row_number().over(
                  Window.partitionBy("shard", "sure_seat")
                  .orderBy((F.col("target") / (2 * F.col("seat") - 1)).desc(), "lane", "seat"))))
    totals = (ranked.groupBy("lane", "shard")
              .agg((F.max("sure") + F.count_if(~F.col("sure_seat") & (F.col("rank") <= F.col("open"))))
                   .alias("blocks")))
    return (totals.groupBy("lane")
            .agg(F.sort_array(F.collect_list(F.struct("shard", "blocks"))).alias("b"))
            .select("lane", F.col("b.blocks").alias("blocks")))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most_repeats: int = 3,
                block_words: int = 128, shards: int = 16, seed: int = 0,
                stretches: int = 256) -> DataFrame:
    """``docs`` with what the mix takes of each row.

    ``docs`` needs ``source`` and ``size`` (words, long).  Added are
    ``source_size``, ``target`` (of the source), ``taken`` (words taken,
    repeats counted) and ``first_shard`` (of the first word taken, else null).
    Blocks can begin and end inside a document, at two places per source at
    most.  A null source is a source of its own, the last in order; a null
    size counts as 0.  Rows equal in every column are taken one after the
    other.  An empty table stays empty, and input columns with the added
    names are replaced.

    A source of any size is split in ``stretches`` stretches of its order, so
    running totals never need more than a stretch in one task.
    """
    content = [F.col(f"`{c}`") for c in docs.columns]
    size = F.coalesce(F.col("size"), F.lit(0)).cast("long")
    placed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ADDED]).alias("row"),
        size.alias("words"),
        F.when(F.col("source").isNull(), "~").otherwise(F.concat(F.lit("="), "source")).alias("lane"),
        F.xxhash64(F.lit(seed), *content).alias("key"),
    ).withColumn("stretch", F.pmod("key", F.lit(stretches)))

    sums = placed.groupBy("lane", "stretch").agg(F.sum("words").alias("words"))
    sources = sums.groupBy("lane").agg(F.sum("words").alias("source_size"))
    targets = target_words(sources, weights, most_repeats)
    plan = targets.join(shard_quotas(targets, block_words, shards), "lane")
    before = Window.partitionBy("lane").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sums.select("lane", "stretch", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("start"))
              .join(plan, "lane"))

    within = (Window.partitionBy("lane", "stretch").orderBy("key")
              .rowsBetween(Window.unboundedPreceding, 0))
    drawn = F.least(F.element_at("blocks", -1) * block_words, F.col("source_size") * most_repeats)
    length = F.greatest("source_size", F.lit(1))
    rounds, extra = F.floor(drawn / length), drawn % length
    upto = lambda place: rounds * place + F.least(place, extra)
    return (placed.withColumn("end", F.sum("words").over(within))
            .join(starts, ["lane", "stretch"])
            .withColumn("end", F.col("end") + F.col("start"))
            .withColumn("begin", F.col("end") - F.col("words"))
            .withColumn("taken", (upto(F.col("end")) - upto(F.col("begin"))).cast("long"))
            .select("row.*", "source_size", "target", "taken",
                    F.when(F.col("taken") > 0,
                           F.size(F.filter("blocks", lambda b: b * block_words <= F.col("begin"))))
                    .alias("first_shard")))


def apply_mix(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it.

    A partly taken document is kept when at least half of it is taken.
    Documents without words take no room in the mix and stay as they are.
    """
    packed = docs.select(F.struct("*").alias("doc"), "source", word_count(F.col(text)).alias("size"))
    copies = F.when(F.col("size") > 0, F.floor(F.col("taken") / F.col("size") + 0.5)).otherwise(1)
    return (mix_sources(packed, **options)
            .select("doc", F.explode(F.array_repeat(F.lit(1), copies.cast("int"))))
            .select("doc.*"))
