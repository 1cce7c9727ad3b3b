"""Market baskets: co-occurrence counts and partner recommendations.

A basket is ``(basket_id, items ARRAY<STRING>)``.  Pairs are generated inside
each basket row with higher-order array functions (no self-join), and every
count is aggregated with map-side partial aggregation, so a popular item or
pair costs one partial row per task rather than one shuffled row per basket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skein.operators.relational import lookup_join, rank_in_groups, top_k_per_group
from skein.session import ensure_checkpoint_dir
from skein.sources.delimited import split_fields

STRIPE_TYPE = T.MapType(T.StringType(), T.LongType())


def parse_baskets(lines: DataFrame, id_col: str = "basket_id", line_col: str = "line") -> DataFrame:
    """Raw comma-separated lines to ``(basket_id, items)``.

    The line loses white space at its two ends only; fields are kept as
    they are, so blanks around an item stay, a trailing comma gives an empty
    last item and an empty line one empty item.
    """
    return lines.select(F.col(id_col).alias("basket_id"), split_fields(line_col).alias("items"))


def cooccurrence_pairs(baskets: DataFrame, items: str = "items") -> DataFrame:
    """Upper triangle of the co-occurrence matrix: ``(item_a, item_b, n)``.

    n counts position pairs over all baskets, so a repeated item pairs with
    itself and ``item_a <= item_b`` in binary order.  Each item of a basket
    meets the items after it as a row of its own, so the memory for a basket
    grows with its length and not with its number of pairs.
    """
    firsts = baskets.select(F.col(items).alias("_all"), F.posexplode(items).alias("_at", "_x"))
    rest = F.slice("_all", F.col("_at") + 2, F.size("_all"))
    return (firsts.select("_x", F.explode(rest).alias("_y"))
                  .groupBy(F.least("_x", "_y").alias("item_a"), F.greatest("_x", "_y").alias("item_b"))
                  .agg(F.count(F.lit(1)).alias("n")))


def stripe_counts(baskets: DataFrame, items: str = "items",
                  keep_lone: bool = False) -> DataFrame:
    """Long form of the stripes: ``(item, partner, n)``.

    Each occurrence of x adds one for every distinct other item of its
    basket.  With ``keep_lone`` an item occurrence without any partner also
    yields a row with a null partner, so items that are always alone are
    not lost.
    """
    occurrences = baskets.select(F.array_distinct(items).alias("_distinct"),
                                 F.explode(items).alias("item"))
    explode = F.explode_outer if keep_lone else F.explode
    return (occurrences.select("item", explode(F.array_remove("_distinct", F.col("item"))).alias("partner"))
                       .groupBy("item", "partner").agg(F.count(F.lit(1)).alias("n")))


def cooccurrence_stripes(baskets: DataFrame, items: str = "items") -> DataFrame:
    """One row per item with a map from each other item to its count.

    An item that never shares a basket with a different item gets an empty
    map.  Counts are aggregated first; the maps are built last.
    """
    counts = stripe_counts(baskets, items, keep_lone=True)
    entry = F.when(F.col("partner").isNotNull(), F.struct("partner", "n"))
    # Entries are sorted by partner so a stripe's key order is deterministic.
    entries = F.array_sort(F.collect_list(entry))
    return (counts.groupBy("item")
                  .agg(F.map_from_entries(entries).cast(STRIPE_TYPE).alias("stripe")))


def stripes_to_counts(stripes: DataFrame) -> DataFrame:
    """Explode stripes back into ``(item, partner, n)`` rows."""
    return stripes.select("item", F.explode("stripe").alias("partner", "n"))


def related_items(pairs: DataFrame, symmetric: bool = True) -> DataFrame:
    """Partners of every item with their pair counts, ranked highest first.

    ``symmetric`` reads each pair in both directions and leaves out an
    item's pairing with itself; otherwise only the first item of a sorted
    pair sees the second (and a pair (x, x) lists x as its own partner).
    Ties are broken by partner in binary order.
    """
    forward = pairs.select(F.col("item_a").alias("item"), F.col("item_b").alias("partner"), "n")
    if symmetric:
        forward = forward.filter(F.col("item") != F.col("partner"))
        backward = forward.select(F.col("partner").alias("item"), F.col("item").alias("partner"), "n")
        forward = forward.unionByName(backward)
    ranked = rank_in_groups(forward, "item", [F.col("n").desc(), F.col("partner").asc()])
    return ranked.select("item", "partner", "n", F.col("rank").cast("int"))


def recommend(counts: DataFrame, k: int = 10, order: str = "count") -> DataFrame:
    """First k partners per item from ``(item, partner, n)`` rows.

    ``order="count"`` ranks by n descending then partner; ``order="name"``
    takes partners alphabetically (binary order) whatever their counts.
    """
    if order == "count":
        by = [F.col("n").desc(), F.col("partner").asc()]
    elif order == "name":
        by = [F.col("partner").asc()]
    else:
        raise ValueError(f"order must be 'count' or 'name', not {order!r}")
    ranked = top_k_per_group(counts, "item", by, k)
    return ranked.select("item", "partner", "n", F.col("rank").cast("int"))


def item_occurrences(baskets: DataFrame, items: str = "items") -> DataFrame:
    """Per item: total occurrences and the most it occurs in any one basket."""
    arr = F.col(items)
    per_basket = F.transform(
        F.array_distinct(arr),
        lambda x: F.struct(x.alias("item"), F.size(F.filter(arr, lambda y: y == x)).alias("c")))
    return (baskets.select(F.inline(per_basket))
                   .groupBy("item").agg(F.sum("c").alias("occ"), F.max("c").alias("most")))


def frequent_pairs(baskets: DataFrame, support: float, items: str = "items",
                   broadcast_limit: int = 100_000) -> DataFrame:
    """Pairs of two different items whose pair count reaches ``support``.

    A-priori pruning: a pair count n(x, y) sums c_b(x) * c_b(y) over baskets
    b, so it is at most occ(x) * R where R is the largest number of times any
    item occurs in one basket.  Items with occ(x) * R below the support can
    be in no reported pair and are removed before any pair is generated; the
    remaining pairs are then counted exactly.  The surviving item set is
    bounded by (total occurrences * R / support) whatever the data size, and
    is broadcast only when its counted size is within ``broadcast_limit``.
    """
    ensure_checkpoint_dir(baskets.sparkSession)
    # One row per item; read three times below, so it is materialized once.
    occ = item_occurrences(baskets, items).checkpoint(eager=True)
    stats = occ.agg(F.max("most").alias("r")).first()
    most = stats["r"] or 0
    candidates = occ.filter(F.col("occ") * F.lit(most) >= F.lit(support)).select("item")
    n_candidates = candidates.count()
    if n_candidates == 0:
        return baskets.sparkSession.createDataFrame(
            [], "item_a string, item_b string, n bigint")
    side = F.broadcast(candidates) if n_candidates <= broadcast_limit else candidates
    kept = (baskets.select("basket_id", F.posexplode(items).alias("pos", "item"))
                   .join(side, "item", "left_semi")
                   .groupBy("basket_id")
                   .agg(F.array_sort(F.collect_list(F.struct("pos", "item"))).alias("_kept"))
                   .select("basket_id", F.col("_kept.item").alias("items")))
    pairs = cooccurrence_pairs(kept)
    return (pairs.filter((F.col("item_a") != F.col("item_b")) & (F.col("n") >= F.lit(support)))
                 .select("item_a", "item_b", "n"))


def generate_baskets(spark, vocabulary: list[str], n: int = 200, low: int = 2, high: int = 10,
                     seed: int = 999) -> DataFrame:
    """Synthetic baskets ``1..n``: k uniform in [low, high] draws with replacement.

    Each draw hashes (seed, basket_id, draw number) to a vocabulary position,
    so a basket depends only on the seed and its id; repeats are then
    removed, keeping first occurrences.
    """
    if not vocabulary:
        raise ValueError("the vocabulary is empty")
    vocab = F.array(*[F.lit(v) for v in vocabulary])
    size = len(vocabulary)
    span = high - low + 1
    bid = F.col("id")
    k = F.lit(low) + F.pmod(F.xxhash64(F.lit(seed), bid, F.lit(-1)), F.lit(span))
    draws = F.transform(F.sequence(F.lit(1), k),
                        lambda j: F.element_at(vocab, F.pmod(F.xxhash64(F.lit(seed), bid, j),
                                                             F.lit(size)).cast("int") + 1))
    return (spark.range(1, n + 1)
                 .select(bid.alias("basket_id"), F.array_distinct(draws).alias("items")))


def frequent_sets(baskets: DataFrame, least: int, items: str = "items") -> DataFrame:
    """``(set, baskets)``: all sets of items that ``least`` baskets or more hold together.

    Sets list their items in ascending order and grow by one item a round.  A
    row stands for a basket that holds a frequent set, with the basket's later
    items that are frequent together with the set, so each round counts only
    extensions of frequent sets, and no task holds more than single baskets
    and the counts.
    """
    spark = baskets.sparkSession
    ensure_checkpoint_dir(spark)
    rows = baskets.select(F.array().cast("array<string>").alias("set"),
                          F.array_sort(F.array_distinct(items)).alias("rest"))
    found = spark.createDataFrame([], "set array<string>, baskets bigint")
    while True:
        counts = (rows.select("set", F.explode("rest").alias("item")).groupBy("set", "item")
                      .agg(F.count(F.lit(1)).alias("baskets")).filter(F.col("baskets") >= least).checkpoint())
        found = found.unionByName(counts.select(F.array_append("set", F.col("item")).alias("set"), "baskets"))
        kept = counts.groupBy("set").agg(F.array_sort(F.collect_list("item")).alias("kept")).filter(F.size("kept") > 1)
        open_sets = kept.count()
        if open_sets == 0:
            return found
        # The outer form keeps Spark from intersecting a second time to drop empty lists.
        rest = (lookup_join(rows, kept, ["set"], size=open_sets)
                .select("set", F.array_intersect("kept", "rest").alias("_all"))
                .select("set", "_all", F.posexplode_outer("_all").alias("_at", "_item")))
        rows = (rest.filter(F.col("_at") + 1 < F.size("_all"))
                    .select(F.array_append("set", F.col("_item")).alias("set"),
                            F.slice("_all", F.col("_at") + 2, F.size("_all")).alias("rest")).checkpoint())


def association_rules(baskets: DataFrame, items: str = "items", min_baskets: int = 10,
                      one_in: int = 500, min_confidence: float = 0.1) -> DataFrame:
    """``(antecedent, consequent, baskets, confidence, lift)``: which items bring which others.

    An item set of any size counts when at least ``min_baskets`` baskets and
    at least one in ``one_in`` hold it.  Each of its items is the consequent
    of one rule, the others its antecedent in ascending order.
    """
    n = baskets.count()
    sets = frequent_sets(baskets, max(min_baskets, -(-n // one_in)), items)
    rules = (sets.filter(F.size("set") > 1).select("set", "baskets", F.explode("set").alias("consequent"))
                 .withColumn("antecedent", F.array_remove("set", F.col("consequent"))))
    before = sets.select(F.col("set").alias("antecedent"), F.col("baskets").alias("_before"))
    alone = sets.filter(F.size("set") == 1).select(F.col("set")[0].alias("consequent"), F.col("baskets").alias("_alone"))
    return (rules.join(before, "antecedent").join(alone, "consequent")
                 .withColumn("confidence", F.col("baskets") / F.col("_before"))
                 .filter(F.col("confidence") >= min_confidence)
                 .select("antecedent", "consequent", "baskets", "confidence",
                         (F.col("confidence") / (F.col("_alone") / F.lit(n))).alias("lift")))
