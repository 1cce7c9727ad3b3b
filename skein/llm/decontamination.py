"""Find benchmark passages in training text by spaced seeds.

A spaced seed hashes the words under the ones of a fixed mask and ignores
those under the zeros, so a replaced word does not hide a passage.  Seeds of
the benchmark are joined with seeds of the texts; each hit fixes how text and
item line up, and the words around it are then compared one by one.

The two masks together leave no gap: however the replaced words are placed, a
passage of six or more words of which 80% agree shares at least one seed with
its item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.llm.common import broadcast_up_to
from skein.session import ensure_checkpoint_dir

WORD = r"[\p{L}\p{M}\p{N}]+"
MASKS = ("1111", "11011")
LEAST_WORDS = 6
BROADCAST_SEEDS = 2_000_000
BROADCAST_HITS = 200_000


def hashed_words(text: Column) -> Column:
    """A hash of each lower-cased word, punctuation left out."""
    return F.transform(F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0)),
                       lambda word: F.xxhash64(word))


def seeds(words: Column, masks: tuple[str, ...] = MASKS) -> Column:
    """Hashes under every mask at every place, all places of one mask after another.

    There are as many places as the shortest mask has.  A longer mask that
    reaches past the last word hashes the words it still covers.
    """
    span = min(map(len, masks))
    places = F.sequence(F.lit(0), F.size(words) - span)

    def under(number: int, mask: str) -> Column:
        return F.transform(places, lambda i: F.xxhash64(
            F.lit(number), *[F.get(words, i + j) for j, bit in enumerate(mask) if bit == "1"]))

    return F.when(F.size(words) >= span, F.concat(*[under(n, m) for n, m in enumerate(masks)]))


def find_overlaps(docs: DataFrame, benchmark: DataFrame, window: int = 20, share: float = 0.8,
                  masks: tuple[str, ...] = MASKS) -> DataFrame:
    """Benchmark passages found in ``docs``.

    Takes ``docs(doc_id, text)`` and ``benchmark(item_id, text)`` with any
    further columns and returns ``(doc_id, text_hash, item_id, place, length,
    matched)``: the item's first word would stand at word ``place`` of the
    text (it can be negative), and ``matched`` of ``length`` words in a row
    agree there, at least ``share`` of them.  ``length`` is ``window``, or
    the whole item if that is shorter.  Items with fewer than ``LEAST_WORDS``
    words are found only where all of them stand in a row; ``place`` is then
    the first such place.  No passage is missed at a ``share`` of 0.8 or
    more; a lower one can need other ``masks``.  Null and empty texts
    hold no passage; rows with equal ids are told apart by ``text_hash``, the
    xxhash64 of the text; repeated rows give one result row.

    A benchmark of up to ``BROADCAST_SEEDS`` seeds is broadcast, a larger one
    is joined by shuffling the seeds.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    span = min(map(len, masks))
    listed = benchmark.select("item_id", hashed_words(F.col("text")).alias("item_words")).distinct()
    items = listed.filter(F.size("item_words") >= LEAST_WORDS)
    places = lambda words: F.size(words) - (span - 1)
    item_seeds = (items.select("item_id", "item_words", F.posexplode(seeds(F.col("item_words"), masks)))
                  .select("item_id", F.col("col").alias("seed"),
                          (F.col("pos") % places("item_words")).alias("item_place"))
                  .distinct())
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    text_seeds = (texts.select("text_hash", hashed_words(F.col("text")).alias("words"))
                  .select("text_hash", places("words").alias("places"),
                          F.posexplode(seeds(F.col("words"), masks))))
    hits = (text_seeds.join(broadcast_up_to(item_seeds, BROADCAST_SEEDS), F.col("col") == F.col("seed"))
            .select("text_hash", "item_id",
                    (F.col("pos") % F.col("places") - F.col("item_place")).alias("place"))
            .distinct().checkpoint())

    lined_up = (texts.join(broadcast_up_to(hits, BROADCAST_HITS), "text_hash")
                .select("doc_id", "text_hash", "item_id", "place", hashed_words(F.col("text")).alias("words"))
                .join(items.withColumnRenamed("item_id", "item"), F.col("item_id").eqNullSafe(F.col("item")))
                .select("doc_id", "text_hash", "item_id", "place",
                        F.least(F.size("item_words"), F.lit(window)).alias("length"),
                        F.transform("item_words", lambda w, i: F.coalesce(
                            F.get("words", i + F.col("place")) == w, F.lit(False)).cast("int")).alias("same")))
    runs = F.transform(F.sequence(F.lit(1), F.size("same") - F.col("length") + 1),
                       lambda i: F.aggregate(F.slice("same", i, F.col("length")), F.lit(0), lambda a, b: a + b))
    found = (lined_up.withColumn("matched", F.array_max(runs))
             .filter(F.col("matched") >= share * F.col("length"))
             .groupBy("doc_id", "text_hash", "item_id")
             .agg(F.max_by(F.struct("place", "length", "matched"), F.struct("matched", "place")).alias("best"))
             .select("doc_id", "text_hash", "item_id", "best.*"))
    short = listed.filter(F.size("item_words").between(1, LEAST_WORDS - 1))
    lengths = sorted(row[0] for row in short.select(F.size("item_words")).distinct().collect())
    return found.unionByName(find_runs(texts, short, lengths)) if lengths else found


def find_runs(texts: DataFrame, items: DataFrame, lengths: list[int]) -> DataFrame:
    """Items of ``items(item_id, item_words)``, as long as ``lengths`` say, whose words stand in a row in a text."""
    def runs(n: int) -> Column:
        places = F.when(F.size("words") >= n, F.sequence(F.lit(0), F.size("words") - n))
        return F.coalesce(F.transform(places, lambda i: F.struct(F.slice("words", i + 1, n).alias("run"),
                                                                 i.alias("place"))), F.array())

    standing = (texts.select("doc_id", "text_hash", hashed_words(F.col("text")).alias("words"))
                .select("doc_id", "text_hash", F.explode(F.concat(*map(runs, lengths))).alias("at"))
                .select("doc_id", "text_hash", "at.*"))
    return (standing.join(broadcast_up_to(items, BROADCAST_SEEDS), F.col("run") == F.col("item_words"))
            .groupBy("doc_id", "text_hash", "item_id")
            .agg(F.min("place").alias("place"), F.first(F.size("run")).alias("length"))
            .select("*", F.col("length").alias("matched")))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark passage.

    Items with fewer than ``LEAST_WORDS`` words, such as a bare "yes", also
    stand in texts that never saw the benchmark and remove nothing.
    """
    passages = benchmark.filter(F.size(hashed_words(F.col("text"))) >= LEAST_WORDS)
    found = (find_overlaps(docs, passages, **options)
             .select(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash")).distinct())
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col("found_id"))
                     & (F.xxhash64("text") == F.col("found_hash")), "left_anti")
