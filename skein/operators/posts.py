"""Social post operators: mention ranking, per-user counts, leading samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.functions.text import build_lexicon, mentions_any
from skein.operators.relational import count_by, count_distinct_by, top_k

MODES = ("task", "sql", "rdd")

# Characters by which a term is looked up in the texts.
SEED_CHARS = 5
# Up to so many terms are sent to all tasks; more are joined by shuffling.
BROADCAST_TERMS = 1_000_000


def mention_predicate(lexicon: Sequence[str], locations: Sequence[str], lang: str = "ru",
                      mode: str = "task") -> Column:
    """Which posts count towards a user's mention total.

    ``task``: (account language matches, or the lower-cased location contains
    a location term) and the post language matches and the text mentions a
    lexicon term.  ``sql``: both languages match; lexicon and location play
    no part.  ``rdd``: (both languages match) or (the location equals a
    location term exactly and the text mentions a term).  Nulls never match
    (the predicate is null or false for them).
    """
    acct = F.col("account_language") == F.lit(lang)
    post = F.col("tweet_language") == F.lit(lang)
    mentions = mentions_any("tweet_text", lexicon)
    if mode == "task":
        near = mentions_any("user_reported_location", [loc.lower() for loc in locations])
        cond = (acct | near) & post & mentions
    elif mode == "sql":
        cond = acct & post
    elif mode == "rdd":
        exact = F.col("user_reported_location").isin(list(locations))
        cond = (acct & post) | (exact & mentions)
    else:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    # Used as a filter, where null already means "drop"; left bare so the
    # equality tests on the language columns reach the Parquet scan.
    return cond


def mention_counts(posts: DataFrame, lexicon: Sequence[str], locations: Sequence[str],
                   lang: str = "ru", mode: str = "task") -> DataFrame:
    """Qualifying posts per user: ``(userid, mention_count)``.

    The task mode counts distinct post ids, so a post sent twice counts
    once; the other two modes count rows.
    """
    qualifying = posts.filter(mention_predicate(lexicon, locations, lang, mode))
    if mode == "task":
        return count_distinct_by(qualifying, ["userid"], "tweetid", "mention_count")
    return count_by(qualifying, ["userid"], "mention_count")


def top_mentioners(posts: DataFrame, lexicon: Sequence[str], locations: Sequence[str],
                   lang: str = "ru", k: int = 1, mode: str = "task") -> DataFrame:
    """The k users with the most qualifying posts, ties to the smallest userid."""
    counts = mention_counts(posts, lexicon, locations, lang, mode)
    return top_k(counts, "mention_count", k, "userid")


def head_sample(df: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """The first n distinct rows in ``order`` (ascending, nulls first).

    Sorting with a limit runs as a per-partition top-L and a merge of L rows
    per partition, all inside the JVM, with no full shuffle.  The first n
    distinct rows of the table are the first n distinct rows of its first L
    rows whenever those L rows hold at least n distinct ones (or are the
    whole table); otherwise L doubles.  Repeated rows are rare, so the first
    L = 2n normally suffices.
    """
    keys = [F.col(c).asc_nulls_first() for c in order]
    limit = 2 * n
    while True:
        prefix = df.orderBy(*keys).limit(limit)
        stats = (prefix.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
                       .agg(F.count(F.lit(1)).alias("distinct_rows"),
                            F.sum("_copies").alias("rows")).first())
        if (stats["distinct_rows"] or 0) >= n or (stats["rows"] or 0) < limit:
            return prefix.distinct().orderBy(*keys).limit(n)
        limit *= 2


def mentioned_terms(texts: DataFrame, terms: DataFrame, text_col: str = "tweet_text",
                    seed: int = SEED_CHARS, broadcast_terms: int = BROADCAST_TERMS) -> DataFrame:
    """``texts`` without the text column, once for each ``term`` that a text contains.

    Texts are lower-cased, terms taken as they are; a null text contains
    nothing.  Each term is looked for by one run of ``seed`` of its
    characters, or by all of a shorter term, and only texts that hold this run
    are searched for the whole term.  Of a term's runs the one that the fewest
    terms share is taken, so common beginnings cause few vain searches.

    A text has about as many runs as characters, far more than its size on
    disk suggests, so the joins name the side to broadcast: at most
    ``broadcast_terms`` terms, never the texts.
    """
    runs = terms.select("term", F.explode(F.when(F.length("term") <= seed, F.array("term"))
                                          .otherwise(_runs(F.col("term"), seed))).alias("seed"))
    shared = runs.groupBy("seed").agg(F.count(F.lit(1)).alias("n"))
    seeds = runs.join(shared, "seed").groupBy("term").agg(F.min(F.struct("n", "seed"))["seed"].alias("seed"))

    counts = dict(seeds.groupBy(F.length("seed")).count().collect())
    text = F.lower(text_col)
    keyed = texts.filter(F.col(text_col).isNotNull()).withColumn("_text", text).drop(text_col)
    held = F.array_distinct(F.concat(F.array().cast("array<string>"), *[_runs(F.col("_text"), n) for n in counts]))
    if sum(counts.values()) <= broadcast_terms:
        found = keyed.withColumn("seed", F.explode(held)).join(F.broadcast(seeds), "seed")
    else:
        keyed = keyed.withColumn("_key", F.xxhash64("_text"))
        possible = (keyed.select("_key", F.explode(held).alias("seed")).join(seeds.hint("merge"), "seed")
                    .select("_key", "term").distinct())
        found = keyed.join(possible.hint("merge"), "_key")
    return found.filter(F.contains("_text", "term")).drop("_text", "_key", "seed")


def _runs(text: Column, length: int) -> Column:
    """All runs of ``length`` characters in a text, overlapping ones included."""
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))"), F.lit(1))


def name_mention_counts(posts: DataFrame, name_cols: Sequence[str]) -> DataFrame:
    """``(term, posts, accounts)``: posts that mention an account's name, and their authors.

    The lexicon holds all names in ``name_cols``; a name that repeats the
    account's hash is none.
    """
    names = posts.select(*[F.when(F.col(c) != F.col("userid"), F.col(c)).alias(c) for c in name_cols])
    hits = mentioned_terms(posts.select("tweetid", "userid", "tweet_text"),
                           build_lexicon(names, name_cols))
    return hits.groupBy("term").agg(F.count_distinct("tweetid").alias("posts"),
                                    F.count_distinct("userid").alias("accounts"))
