"""Post jobs: validation, filtering, mention ranking, per-user counts, ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skein.functions.ids import parent_id, valid_parent_id
from skein.functions.text import mentions_any
from skein.operators import influence
from skein.operators import posts as ops
from skein.operators.relational import count_by, count_distinct_by, filter_values, top_k
from skein.session import job_folder
from skein.sources import delimited
from skein.sources.tables import POSTS_SCHEMA, read_table, table_path

# Lexicon of politicians' surnames (lower-case stems), the location terms and
# the language code used by the mention ranking.
LEXICON = ("квильтон", "брамбелл", "фаркрест", "нордвейл", "стейнмор", "лорвинг")
LOCATIONS = ("РФ", "Россия")
LANGUAGE = "ru"
TOP_POSTERS = 10
HEAD_ROWS = 10


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts")


def posts_valid_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts whose parent id is absent or a well-formed 18-digit id."""
    return (posts(spark, data_dir).filter(valid_parent_id("in_reply_to_tweetid"))
            .select("tweetid", "userid", "in_reply_to_tweetid"))


_VALID = "(in_reply_to_tweetid IS NULL OR regexp_full_match(in_reply_to_tweetid, '[0-9]{18}'))"

POSTS_VALID_PARENT_SQL = f"""
SELECT tweetid, userid, in_reply_to_tweetid FROM posts WHERE {_VALID}
"""


def posts_filter_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts in Russian by accounts whose language is Russian."""
    return (filter_values(posts(spark, data_dir),
                          {"account_language": LANGUAGE, "tweet_language": LANGUAGE})
            .select("tweetid", "userid"))


POSTS_FILTER_VALUES_SQL = """
SELECT tweetid, userid FROM posts WHERE account_language = 'ru' AND tweet_language = 'ru'
"""


def posts_mentioning_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts whose lower-cased text contains a surname of the lexicon."""
    return (posts(spark, data_dir).filter(mentions_any("tweet_text", LEXICON))
            .select("tweetid", "userid"))


_MENTIONS = "(" + " OR ".join(f"contains(lower(tweet_text), '{t}')" for t in LEXICON) + ")"

POSTS_MENTIONING_TERMS_SQL = f"SELECT tweetid, userid FROM posts WHERE {_MENTIONS}"


def top_mentioners_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account from Russia that most often mentions the lexicon's surnames."""
    return ops.top_mentioners(posts(spark, data_dir), LEXICON, LOCATIONS, LANGUAGE, 1, "task")


TOP_MENTIONERS_TASK_SQL = f"""
SELECT userid, count(DISTINCT tweetid) AS mention_count FROM posts
WHERE (account_language = 'ru' OR contains(lower(user_reported_location), 'россия')
       OR contains(lower(user_reported_location), 'рф'))
  AND tweet_language = 'ru' AND {_MENTIONS}
GROUP BY userid ORDER BY mention_count DESC, userid LIMIT 1
"""


def top_mentioners_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mention ranking counting every post where both languages are Russian."""
    return ops.top_mentioners(posts(spark, data_dir), LEXICON, LOCATIONS, LANGUAGE, 1, "sql")


TOP_MENTIONERS_SQL_SQL = """
SELECT userid, count(*) AS mention_count FROM posts
WHERE account_language = 'ru' AND tweet_language = 'ru'
GROUP BY userid ORDER BY mention_count DESC, userid LIMIT 1
"""


def top_mentioners_rdd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mention ranking over posts in Russian, or with an exact Russian location and a mention."""
    return ops.top_mentioners(posts(spark, data_dir), LEXICON, LOCATIONS, LANGUAGE, 1, "rdd")


TOP_MENTIONERS_RDD_SQL = f"""
SELECT userid, count(*) AS mention_count FROM posts
WHERE coalesce((account_language = 'ru' AND tweet_language = 'ru')
            OR (user_reported_location IN ('РФ', 'Россия') AND {_MENTIONS}), false)
GROUP BY userid ORDER BY mention_count DESC, userid LIMIT 1
"""


def posts_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of post rows per account, repeated rows each time."""
    return count_by(posts(spark, data_dir), ["userid"], "posts")


POSTS_PER_USER_SQL = "SELECT userid, count(*) AS posts FROM posts GROUP BY userid"


def top_posters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten accounts with the most distinct posts, ranked."""
    counts = count_distinct_by(posts(spark, data_dir), ["userid"], "tweetid", "posts")
    ranked = top_k(counts, "posts", TOP_POSTERS, "userid", rank_col="rank")
    return ranked.select("userid", "posts", F.col("rank").cast("int"))


TOP_POSTERS_SQL = """
SELECT userid, posts, CAST(row_number() OVER (ORDER BY posts DESC, userid) AS INTEGER) AS rank
FROM (SELECT userid, count(DISTINCT tweetid) AS posts FROM posts GROUP BY userid)
ORDER BY posts DESC, userid LIMIT 10
"""


def posts_head_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten distinct posts by time and id: a first look at the export."""
    cols = ["tweetid", "userid", "tweet_time", "tweet_text"]
    sample = ops.head_sample(posts(spark, data_dir).select(*cols),
                             ["tweet_time", "tweetid"], HEAD_ROWS)
    return sample.select(*cols)


POSTS_HEAD_SAMPLE_SQL = """
SELECT DISTINCT tweetid, userid, tweet_time, tweet_text FROM posts
ORDER BY tweet_time, tweetid LIMIT 10
"""


# -- ingest ---------------------------------------------------------------

CLEAN = "clean"
QUARANTINE = "quarantine"


def clean_posts(raw: DataFrame) -> DataFrame:
    """Distinct rows with a ``status`` of clean or quarantine and the numeric parent id."""
    return (raw.dropDuplicates()
               .withColumn("parent_id", parent_id("in_reply_to_tweetid"))
               .withColumn("status", F.when(valid_parent_id("in_reply_to_tweetid"), F.lit(CLEAN))
                                      .otherwise(F.lit(QUARANTINE))))


def ingest_posts(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Ingest a raw post export into a clean table and a quarantine table.

    The export is read with the declared schema; exact repeated rows are
    dropped; rows whose parent id is invalid go to quarantine with their
    original text.  Both tables are written in one pass, as the two
    ``status`` partitions of ``out_dir/posts``, replacing earlier output.
    Returns the clean table.
    """
    raw = spark.read.schema(POSTS_SCHEMA).parquet(source)
    (clean_posts(raw).write.mode("overwrite").partitionBy("status")
                     .parquet(f"{out_dir}/posts"))
    return read_clean(spark, out_dir)


def read_clean(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read_status(spark, out_dir, CLEAN)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read_status(spark, out_dir, QUARANTINE)


def _read_status(spark: SparkSession, out_dir: str, status: str) -> DataFrame:
    """Rows of one status; none when the ingest met no such row."""
    schema = T.StructType([*_clean_schema().fields, T.StructField("status", T.StringType())])
    return (spark.read.schema(schema).parquet(f"{out_dir}/posts")
            .filter(F.col("status") == status).drop("status"))


def _clean_schema():
    return T.StructType(list(POSTS_SCHEMA.fields) + [T.StructField("parent_id", T.LongType())])


def posts_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch ingest of the post export; returns the clean table."""
    out_dir = job_folder(spark, "posts_ingest", data_dir)
    return ingest_posts(spark, table_path(data_dir, "posts"), out_dir)


POSTS_INGEST_SQL = f"""
SELECT DISTINCT *, CAST(in_reply_to_tweetid AS BIGINT) AS parent_id FROM posts WHERE {_VALID}
"""


NAME_COLUMNS = ("user_display_name", "user_screen_name")


def name_mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many posts and accounts mention each account name."""
    return ops.name_mention_counts(posts(spark, data_dir), NAME_COLUMNS)


NAME_MENTION_COUNTS_SQL = r"""
WITH terms AS (
  SELECT DISTINCT lower(name) AS term
  FROM (SELECT userid, unnest([user_display_name, user_screen_name]) AS name FROM posts)
  WHERE name <> userid AND NOT regexp_full_match(name, '\s*')
), texts AS (
  SELECT DISTINCT tweetid, userid, lower(tweet_text) AS body FROM posts
)
SELECT term, count(DISTINCT tweetid) AS posts, count(DISTINCT userid) AS accounts
FROM terms JOIN texts ON contains(body, term) GROUP BY term
"""


def account_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts by influence in the reply network, 1 on average."""
    return influence.account_influence(posts(spark, data_dir))



def posts_csv_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each column of the post export holds, found from comma-separated text alone."""
    path = job_folder(spark, "posts_csv_profile", data_dir) + "/posts"
    delimited.write_delimited(posts(spark, data_dir), path, header=True, options={
        **delimited.UNCHANGED_TEXT, "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"})
    table = spark.read.options(**delimited.UNCHANGED_TEXT).option("header", "true").csv(path)
    return delimited.profile_fields(table)


POSTS_CSV_PROFILE_SQL = r"""
WITH names AS (
  SELECT unnest(keys) AS column_name, generate_subscripts(keys, 1) - 1 AS position
  FROM (SELECT json_keys(to_json(p)) AS keys FROM posts p LIMIT 1)
), cells AS (
  UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM posts) ON COLUMNS(*) INTO NAME column_name VALUE v
), stats AS (
  SELECT column_name, count(*) AS filled, count(DISTINCT v) AS distinct_values,
    CASE WHEN bool_and(regexp_full_match(v, '-?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL) THEN 'integer'
         WHEN bool_and(regexp_full_match(v, '-?[0-9]+(\.[0-9]*)?(e[+-]?[0-9]+)?')) THEN 'number'
         WHEN bool_and(v IN ('true', 'false')) THEN 'boolean'
         WHEN bool_and(regexp_full_match(v, '....-..-..') AND TRY_CAST(v AS DATE) IS NOT NULL) THEN 'date'
         WHEN bool_and(regexp_full_match(v, '....-..-.. ..:..:..') AND TRY_CAST(v AS TIMESTAMP) IS NOT NULL)
           THEN 'timestamp'
         ELSE 'text' END AS kind
  FROM cells WHERE v <> '' GROUP BY column_name
)
SELECT CAST(position AS INTEGER) AS position, column_name, coalesce(kind, 'text') AS kind,
       coalesce(filled, 0) AS filled, coalesce(distinct_values, 0) AS distinct_values
FROM names LEFT JOIN stats USING (column_name)
"""
