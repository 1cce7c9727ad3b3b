"""Structured Streaming jobs over arriving post files.

Posts arrive as Parquet files in a folder.  Each job keeps its progress and
state in a checkpoint folder, so a stopped job resumes where it left off.

* Repeats are dropped with streaming de-duplication on the post id.  No
  watermark is set, because late rows must still be accepted; the state
  therefore holds every post id seen, and is kept in the RocksDB state store
  so it can outgrow memory.
* Sinks are ``foreachBatch`` writers that replace only their own
  ``batch_id`` partition.  Spark replays an unfinished micro-batch with the
  same id after a restart, so a replay rewrites that partition instead of
  adding rows twice.
* Counters run in update mode and append the changed counts of every batch
  to a change log; the current table is the latest row per key.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skein.functions.ids import parent_id, valid_parent_id
from skein.operators.posts import mention_predicate
from skein.sources.tables import POSTS_SCHEMA

ROCKSDB_PROVIDER = ("org.apache.spark.sql.execution.streaming.state."
                    "RocksDBStateStoreProvider")
STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a store."""
    if not spark.conf.get(STATE_PROVIDER_KEY, None) or \
            spark.conf.get(STATE_PROVIDER_KEY).endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)


def posts_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of post rows from the files in ``folder`` whose names match ``pattern``."""
    reader = (spark.readStream.schema(POSTS_SCHEMA)
              .option("pathGlobFilter", pattern))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _replace_batch(df: DataFrame, path: str, batch_id: int, partition_cols=()) -> None:
    """Write one micro-batch into its own partition, replacing a partial earlier attempt."""
    (df.withColumn("batch_id", F.lit(batch_id))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_cols, "batch_id").parquet(path))


def _run(stream_df: DataFrame, checkpoint: str, sink, output_mode: str = "append",
         available_now: bool = True):
    writer = (stream_df.writeStream.outputMode(output_mode).foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def run_ingest(spark: SparkSession, folder: str, out_dir: str, pattern: str = "*.parquet",
               max_files_per_trigger: int | None = None, available_now: bool = True):
    """Clean arriving posts into ``out_dir/posts/status=clean`` and ``status=quarantine``.

    Same cleaning as the batch ingest: each distinct post once, the numeric
    parent id added, rows with an invalid parent id quarantined with their
    original text.  Returns the streaming query (finished when
    ``available_now``).
    """
    use_rocksdb_state(spark)
    rows = (posts_stream(spark, folder, pattern, max_files_per_trigger)
            .dropDuplicates(["tweetid"])
            .withColumn("parent_id", parent_id("in_reply_to_tweetid"))
            .withColumn("status", F.when(valid_parent_id("in_reply_to_tweetid"), F.lit("clean"))
                                   .otherwise(F.lit("quarantine"))))

    def sink(batch: DataFrame, batch_id: int) -> None:
        _replace_batch(batch, f"{out_dir}/posts", batch_id, ["status"])

    return _run(rows, f"{out_dir}/_checkpoint", sink, "append", available_now)


def clean_schema() -> T.StructType:
    return T.StructType(list(POSTS_SCHEMA.fields) + [T.StructField("parent_id", T.LongType())])


def read_ingested(spark: SparkSession, out_dir: str, status: str = "clean") -> DataFrame:
    """The ingested table of one status, without the bookkeeping columns."""
    schema = T.StructType(list(clean_schema().fields) + [T.StructField("batch_id", T.LongType())])
    try:
        df = spark.read.schema(schema).parquet(f"{out_dir}/posts/status={status}")
    except AnalysisException:
        # No batch has produced rows of this status yet.
        return spark.createDataFrame([], clean_schema())
    return df.drop("batch_id")


def run_mention_counts(spark: SparkSession, folder: str, out_dir: str, lexicon, locations,
                       lang: str = "ru", pattern: str = "*.parquet",
                       max_files_per_trigger: int | None = None, available_now: bool = True):
    """Keep distinct qualifying posts per user up to date in ``out_dir/counts``."""
    use_rocksdb_state(spark)
    counts = (posts_stream(spark, folder, pattern, max_files_per_trigger)
              .filter(mention_predicate(lexicon, locations, lang, "task"))
              .dropDuplicates(["tweetid"])
              .groupBy("userid").agg(F.count(F.lit(1)).alias("mention_count")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        _replace_batch(batch, f"{out_dir}/counts", batch_id)

    return _run(counts, f"{out_dir}/_checkpoint", sink, "update", available_now)


def run_reply_counts(spark: SparkSession, folder: str, out_dir: str, pattern: str = "*.parquet",
                     max_files_per_trigger: int | None = None, available_now: bool = True):
    """Keep distinct replies per parent id up to date in ``out_dir/counts``."""
    use_rocksdb_state(spark)
    counts = (posts_stream(spark, folder, pattern, max_files_per_trigger)
              .filter(valid_parent_id("in_reply_to_tweetid")
                      & F.col("in_reply_to_tweetid").isNotNull())
              .dropDuplicates(["tweetid"])
              .groupBy(parent_id("in_reply_to_tweetid").alias("id"))
              .agg(F.count(F.lit(1)).alias("in_degree")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        _replace_batch(batch, f"{out_dir}/counts", batch_id)

    return _run(counts, f"{out_dir}/_checkpoint", sink, "update", available_now)


def read_latest_counts(spark: SparkSession, out_dir: str, key: str, key_type: str,
                       value: str) -> DataFrame:
    """The current counts: for each key, the value from its latest batch."""
    schema = f"{key} {key_type}, {value} long, batch_id long"
    try:
        log = spark.read.schema(schema).parquet(f"{out_dir}/counts")
    except AnalysisException:
        # Nothing has been published yet.
        return spark.createDataFrame([], f"{key} {key_type}, {value} long")
    return log.groupBy(key).agg(F.max_by(value, "batch_id").alias(value))
