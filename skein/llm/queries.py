"""Corpus jobs over the tables of one folder, each a function of (spark, data_dir)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm import (backoff, compression, decontamination, licenses, mixing, ngram_join, personal_data,
                       quality, sharding, token_store, whitening)
from skein.session import ensure_checkpoint_dir
from skein.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words the mix of sources takes from each document, weights 5, 2 and 1 in turn."""
    docs = _table(spark, data_dir, "documents")
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    return (mixing.mix_sources(sized)
            .select("doc_id", "size", "source_size", "target", "taken", "first_shard"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the passages."""
    return (decontamination.find_overlaps(_table(spark, data_dir, "documents"),
                                          _table(spark, data_dir, "benchmark"))
            .drop("text_hash"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents in 16 shards of equal row counts and read back where each one lies."""
    path = f"{ensure_checkpoint_dir(spark)}/shards-{uuid.uuid4().hex}"
    sharding.write_shards(_table(spark, data_dir, "documents"), path, 16)
    text = F.coalesce("text", F.lit(""))
    return spark.read.parquet(path).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in each document, exact phrases and misspelt notices."""
    return licenses.find_licenses(_table(spark, data_dir, "documents"))


def compression_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of each document and whether it compresses like the good ones of its length."""
    docs = _table(spark, data_dir, "documents")
    return compression.compression_bands(docs, compression.fit_bands(docs, _table(spark, data_dir, "labels")))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents to a new token store and read back where each one lies in it."""
    path = token_store.new_store_path(spark)
    token_store.write_token_store(_table(spark, data_dir, "documents"), path,
                                  os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_store.read_token_store(spark, path)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of each document."""
    return ngram_join.join_ngrams(_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document from its form, its source and its language section."""
    return (quality.score_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
            .drop("text_hash"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts, a digest of the patterns' finds, and all spans."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    found = personal_data.find_personal_data(_table(spark, data_dir, "documents"))
    by_pattern = F.filter("found", lambda s: s["by_pattern"])
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone",
                        F.sha2(listed(by_pattern), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"), F.size("found").cast("long").alias("n_spans"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding along the 32 main components of all, in units of their deviation.

    Entries are counted in steps of 1/64.  ``deviation`` is each vector's
    exact squared distance from the mean, times the squared number of vectors;
    it is null where that does not fit a long.
    """
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    vectors = (whitening.usable_vectors(_table(spark, data_dir, "embeddings"), "embedding")
               .select("vec_id", steps.alias("vector")))
    sums = (vectors.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col").alias("total"), F.count("col"))
            .orderBy("pos").collect())
    n = sums[0][2] if sums else 0
    off = F.zip_with("vector", F.array(*[F.lit(row.total) for row in sums]).cast("array<bigint>"),
                     lambda x, total: x * F.lit(n).cast("bigint") - total)
    deviation = F.aggregate(off, F.lit(0).cast("bigint"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    exact = vectors.select("*", F.lit(n).cast("bigint").alias("n"), deviation.alias("deviation"))
    return (whitening.whiten(exact, "vector", ["vec_id", "n", "deviation"])
            .select("vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of each document under a model of nine tenths of them."""
    tenth = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return backoff.score_texts(_table(spark, data_dir, "documents").withColumn("held_out", tenth))
