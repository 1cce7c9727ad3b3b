"""Streaming post jobs bound to an input folder.

Each job streams the ``posts`` table of ``data_dir``, one file or a folder of
them, to completion, keeping
its checkpoint and tables in a job folder tied to that input, so a rerun
resumes from its checkpoint and finds nothing new to add.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skein.plans.posts import LANGUAGE, LEXICON, LOCATIONS
from skein.plans.posts import POSTS_INGEST_SQL as _INGEST_SQL
from skein.plans.posts import TOP_MENTIONERS_TASK_SQL as _TASK_SQL
from skein.plans.threads import REPLY_IN_DEGREES_SQL
from skein.session import job_folder
from skein.streaming import posts as streams

POSTS_FILES = "*.parquet"


def _posts_path(data_dir: str) -> str:
    """The posts table as a path pattern: streams take a single file only that way."""
    return f"{data_dir.rstrip('/')}/posts[.]parquet"


def posts_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous ingest of the post files; returns the clean table once caught up."""
    out_dir = job_folder(spark, "posts_stream_ingest", data_dir)
    streams.run_ingest(spark, _posts_path(data_dir), out_dir, POSTS_FILES)
    return streams.read_ingested(spark, out_dir, "clean")


def stream_mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user counts of distinct qualifying mention posts, kept current by a stream."""
    out_dir = job_folder(spark, "stream_mention_counts", data_dir)
    streams.run_mention_counts(spark, _posts_path(data_dir), out_dir, LEXICON, LOCATIONS,
                               LANGUAGE, POSTS_FILES)
    return streams.read_latest_counts(spark, out_dir, "userid", "string", "mention_count")


def stream_reply_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct replies per parent post, kept current by a stream."""
    out_dir = job_folder(spark, "stream_reply_counts", data_dir)
    streams.run_reply_counts(spark, _posts_path(data_dir), out_dir, POSTS_FILES)
    return streams.read_latest_counts(spark, out_dir, "id", "long", "in_degree")


POSTS_STREAM_INGEST_SQL = _INGEST_SQL

STREAM_MENTION_COUNTS_SQL = _TASK_SQL.replace(
    "GROUP BY userid ORDER BY mention_count DESC, userid LIMIT 1", "GROUP BY userid")

STREAM_REPLY_COUNTS_SQL = REPLY_IN_DEGREES_SQL
