"""Basket jobs: parse raw lines, count co-occurrences, recommend partners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skein.operators import baskets as ops
from skein.session import job_folder
from skein.sources.keyvalue import read_key_values, write_key_values
from skein.sources.tables import read_table

# Recommendation list length, frequent-pair support and error (as shares of
# the basket count), and the generator's defaults.
RECOMMEND_K = 10
PAIR_SUPPORT = 0.001
PAIR_ERROR = 0.0005
GENERATE_N = 200
GENERATE_DRAWS = (2, 10)
GENERATE_VOCABULARY = 100
GENERATE_SEED = 999


def baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.parse_baskets(read_table(spark, data_dir, "basket_lines"))


def basket_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw basket line as its ordered list of items."""
    return baskets(spark, data_dir)


# Baskets as DuckDB lists, and one row per item occurrence with its position.
_BASKETS_CTE = r"""
b AS (
  SELECT basket_id,
         string_split(regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), ',') AS items
  FROM basket_lines
), e AS (
  SELECT basket_id, unnest(items) AS item, generate_subscripts(items, 1) AS pos FROM b
)"""

BASKET_PARSE_SQL = "WITH " + _BASKETS_CTE + " SELECT basket_id, items FROM b"


def cooccurrence_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-occurrence counts of sorted item pairs over all position pairs."""
    return ops.cooccurrence_pairs(baskets(spark, data_dir))


_PAIRS_CTE = _BASKETS_CTE + """, pairs AS (
  SELECT least(x.item, y.item) AS item_a, greatest(x.item, y.item) AS item_b,
         CAST(count(*) AS BIGINT) AS n
  FROM e x JOIN e y ON x.basket_id = y.basket_id AND x.pos < y.pos
  GROUP BY 1, 2
)"""

COOCCURRENCE_PAIRS_SQL = "WITH " + _PAIRS_CTE + " SELECT item_a, item_b, n FROM pairs"


def cooccurrence_stripes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item, a map from each other item of its baskets to the count."""
    return ops.cooccurrence_stripes(baskets(spark, data_dir))


_STRIPES_CTE = _BASKETS_CTE + """, d AS (
  SELECT DISTINCT basket_id, item FROM e
), sc AS (
  SELECT x.item, y.item AS partner, CAST(count(*) AS BIGINT) AS n
  FROM e x JOIN d y ON x.basket_id = y.basket_id AND x.item <> y.item
  GROUP BY 1, 2
)"""

COOCCURRENCE_STRIPES_SQL = "WITH " + _STRIPES_CTE + """
SELECT i.item,
       CASE WHEN count(sc.partner) = 0 THEN MAP {}
            ELSE map_from_entries(list(struct_pack(k := sc.partner, v := sc.n) ORDER BY sc.partner)
                                  FILTER (WHERE sc.partner IS NOT NULL)) END AS stripe
FROM (SELECT DISTINCT item FROM e) i LEFT JOIN sc ON i.item = sc.item
GROUP BY i.item
"""


def related_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """All partners of every item, from pairs read both ways, ranked by count."""
    return ops.related_items(ops.cooccurrence_pairs(baskets(spark, data_dir)), symmetric=True)


RELATED_ITEMS_SQL = "WITH " + _PAIRS_CTE + """, both_ways AS (
  SELECT item_a AS item, item_b AS partner, n FROM pairs WHERE item_a <> item_b
  UNION ALL
  SELECT item_b, item_a, n FROM pairs WHERE item_a <> item_b
)
SELECT item, partner, n,
       CAST(row_number() OVER (PARTITION BY item ORDER BY n DESC, partner) AS INTEGER) AS rank
FROM both_ways
"""


def related_items_first_of_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partners seen only where the item is the first of a sorted pair."""
    return ops.related_items(ops.cooccurrence_pairs(baskets(spark, data_dir)), symmetric=False)


RELATED_ITEMS_FIRST_OF_PAIR_SQL = "WITH " + _PAIRS_CTE + """
SELECT item_a AS item, item_b AS partner, n,
       CAST(row_number() OVER (PARTITION BY item_a ORDER BY n DESC, item_b) AS INTEGER) AS rank
FROM pairs
"""


def recommend_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten partners per item, most frequent first, from the stripes."""
    return ops.recommend(ops.stripe_counts(baskets(spark, data_dir)), RECOMMEND_K, "count")


RECOMMEND_BY_COUNT_SQL = "WITH " + _STRIPES_CTE + """
SELECT item, partner, n, rank FROM (
  SELECT item, partner, n,
         CAST(row_number() OVER (PARTITION BY item ORDER BY n DESC, partner) AS INTEGER) AS rank
  FROM sc) WHERE rank <= 10
"""


def recommend_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten partners per item, taken alphabetically, from the stripes."""
    return ops.recommend(ops.stripe_counts(baskets(spark, data_dir)), RECOMMEND_K, "name")


RECOMMEND_BY_NAME_SQL = "WITH " + _STRIPES_CTE + """
SELECT item, partner, n, rank FROM (
  SELECT item, partner, n,
         CAST(row_number() OVER (PARTITION BY item ORDER BY partner) AS INTEGER) AS rank
  FROM sc) WHERE rank <= 10
"""


def run_basket_job(lines: DataFrame, out_dir: str, k: int = RECOMMEND_K) -> DataFrame:
    """Count pairs and stripes, save both as key/value text, recommend from the saved stripes.

    Pairs are saved as ``[item_a, item_b] <TAB> n`` and stripes as
    ``item <TAB> {partner: n, ...}``; both folders are replaced.  The
    recommendations are computed from the stripes read back from every part
    file, so the saved text is the hand-over between the two halves.
    """
    spark = lines.sparkSession
    parsed = ops.parse_baskets(lines)
    pairs = ops.cooccurrence_pairs(parsed)
    write_key_values(pairs, F.array("item_a", "item_b"), "n", f"{out_dir}/pairs")
    stripes = ops.cooccurrence_stripes(parsed)
    write_key_values(stripes, "item", "stripe", f"{out_dir}/stripes")
    saved = read_key_values(spark, f"{out_dir}/stripes", T.StringType(), ops.STRIPE_TYPE)
    counts = ops.stripes_to_counts(saved.select(F.col("key").alias("item"),
                                                F.col("value").alias("stripe")))
    return ops.recommend(counts, k, "name")


def basket_recommendation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole basket job over the raw lines, output in a job folder."""
    out_dir = job_folder(spark, "basket_recommendation_job", data_dir)
    return run_basket_job(read_table(spark, data_dir, "basket_lines"), out_dir)


BASKET_RECOMMENDATION_JOB_SQL = RECOMMEND_BY_NAME_SQL


def vocabulary(lines: DataFrame, size: int = GENERATE_VOCABULARY) -> list[str]:
    """The ``size`` smallest distinct items after trimming and lower-casing.

    Only ``size`` strings reach the driver.
    """
    items = (ops.parse_baskets(lines)
                .select(F.explode("items").alias("raw"))
                .select(F.lower(F.regexp_replace("raw", r"^[ \t\r\n]+|[ \t\r\n]+$", ""))
                         .alias("item"))
                .filter(F.col("item") != F.lit(""))
                .distinct().orderBy("item").limit(size))
    return [r.item for r in items.collect()]


def generate_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded synthetic baskets drawn from the vocabulary of the real ones."""
    vocab = vocabulary(read_table(spark, data_dir, "basket_lines"))
    low, high = GENERATE_DRAWS
    return ops.generate_baskets(spark, vocab, GENERATE_N, low, high, GENERATE_SEED)


def approx_top_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent pairs of different items, support 0.1 percent of the baskets.

    Counts are exact for the reported pairs (error 0, within the allowed
    0.05 percent); the saving is that rare items are pruned before any pair
    is generated.
    """
    lines = read_table(spark, data_dir, "basket_lines")
    n_baskets = lines.count()
    support = PAIR_SUPPORT * n_baskets
    return ops.frequent_pairs(ops.parse_baskets(lines), support)


def approx_pair_bounds(n_baskets: int) -> tuple[float, float]:
    """(support, error) thresholds for ``n_baskets`` baskets."""
    return PAIR_SUPPORT * n_baskets, PAIR_ERROR * n_baskets


def basket_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which items tend to join which others, from frequent item sets of any size."""
    return ops.association_rules(baskets(spark, data_dir))
