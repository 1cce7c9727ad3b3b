"""Naive Bayes text classification with per-token evidence.

The model keeps one row per vocabulary word, so it is joined to the tokens
it scores rather than collected: the vocabulary grows with the corpus.  Only
the two class counts reach the driver.  Spark broadcasts the word table on
its own when its measured size is under the broadcast threshold.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.functions.text import STOP_WORDS, remove_stop_words, tokenize
from skein.operators.relational import among_first, lookup_join, union_distinct
from skein.session import ensure_checkpoint_dir

# Weight of a token the model has never seen, in both classes.
UNKNOWN_WEIGHT = 1e-10


class OneClassTrainingData(ValueError):
    """Training data holds messages of one class only."""


@dataclass
class NaiveBayesModel:
    """Class priors and a distributed word table.

    ``words`` has ``word, spam_occ, ham_occ, spam_weight, ham_weight``.
    """

    words: DataFrame
    spam_docs: int
    ham_docs: int

    @property
    def spam_prior(self) -> float:
        return self.spam_docs / (self.spam_docs + self.ham_docs)

    @property
    def ham_prior(self) -> float:
        return self.ham_docs / (self.spam_docs + self.ham_docs)

    def table(self) -> DataFrame:
        """Word weights plus one row with a null word carrying the priors."""
        spark = self.words.sparkSession
        priors = spark.createDataFrame([(None, self.spam_prior, self.ham_prior)],
                                       "word string, spam_weight double, ham_weight double")
        return self.words.select("word", "spam_weight", "ham_weight").unionByName(priors)


def is_spam(label: Column | str, positive: str = "spam") -> Column:
    """Only the exact positive label is spam; anything else, null included, is ham."""
    c = F.col(label) if isinstance(label, str) else label
    return F.coalesce(c == F.lit(positive), F.lit(False))


def ordered_split(df: DataFrame, order_col: str, ratio: float = 0.8) -> DataFrame:
    """Add ``split``: the first floor(ratio * n) rows by ``order_col`` train, the rest test.

    ``order_col`` must be unique.  Only that column is ranked, by range
    partitions, so no task sees the whole table and no text is moved.
    """
    n = df.count()
    cut = math.floor(n * ratio)
    return df.withColumn("split", F.when(among_first(df, [order_col], cut), F.lit("train"))
                                   .otherwise(F.lit("test")))


def prepare(docs: DataFrame, id_col: str, label_col: str, text_col: str,
            positive: str = "spam") -> DataFrame:
    """``(id, is_spam, text, tokens)`` for labelled messages."""
    return docs.select(F.col(id_col).alias("id"), is_spam(label_col, positive).alias("is_spam"),
                       F.col(text_col).alias("text"), tokenize(text_col).alias("tokens"))


def fit(train: DataFrame, stop_words=STOP_WORDS) -> NaiveBayesModel:
    """Priors N_c / N and weights (occurrences of w in class c + 1) / (N_c + 2).

    ``train`` has ``is_spam`` and ``tokens``.  N_c counts messages; stop
    words are removed before counting.
    """
    ensure_checkpoint_dir(train.sparkSession)
    counts = train.agg(F.count_if(F.col("is_spam")).alias("spam"),
                       F.count_if(~F.col("is_spam")).alias("ham")).first()
    spam_docs, ham_docs = int(counts["spam"]), int(counts["ham"])
    if spam_docs == 0 or ham_docs == 0:
        raise OneClassTrainingData("training data needs both spam and ham messages")
    occ = (train.select("is_spam", F.explode(remove_stop_words("tokens", stop_words)).alias("word"))
                .groupBy("word")
                .agg(F.count_if(F.col("is_spam")).alias("spam_occ"),
                     F.count_if(~F.col("is_spam")).alias("ham_occ")))
    words = occ.select(
        "word", "spam_occ", "ham_occ",
        ((F.col("spam_occ") + 1) / F.lit(spam_docs + 2)).alias("spam_weight"),
        ((F.col("ham_occ") + 1) / F.lit(ham_docs + 2)).alias("ham_weight")).checkpoint()
    return NaiveBayesModel(words, spam_docs, ham_docs)


def vocabulary(train: DataFrame, stop_words=STOP_WORDS) -> DataFrame:
    """Distinct non-stop-word tokens of the training messages.

    The union of the spam vocabulary and the ham vocabulary; each side is
    de-duplicated before the union, so a common word crosses the shuffle
    once per side at most.
    """
    words = train.select("is_spam",
                         F.explode(remove_stop_words("tokens", stop_words)).alias("word"))
    spam = words.filter(F.col("is_spam")).select("word").distinct()
    ham = words.filter(~F.col("is_spam")).select("word").distinct()
    return union_distinct(spam, ham)


def token_scores(model: NaiveBayesModel, docs: DataFrame) -> DataFrame:
    """One row per token: ``(id, pos, token, log_spam, log_ham, in_spam)``.

    Every token counts, stop words included; a word the model lacks weighs
    ``UNKNOWN_WEIGHT`` in both classes.  ``in_spam`` marks words seen in a
    training spam message.
    """
    exploded = docs.select("id", F.posexplode("tokens").alias("pos", "token"))
    words = model.words.select(F.col("word").alias("token"), "spam_occ", "spam_weight", "ham_weight")
    joined = lookup_join(exploded, words, ["token"], "left")
    return joined.select(
        "id", "pos", "token",
        F.log(F.coalesce("spam_weight", F.lit(UNKNOWN_WEIGHT))).alias("log_spam"),
        F.log(F.coalesce("ham_weight", F.lit(UNKNOWN_WEIGHT))).alias("log_ham"),
        F.coalesce(F.col("spam_occ") > 0, F.lit(False)).alias("in_spam"))


def predict(model: NaiveBayesModel, docs: DataFrame) -> DataFrame:
    """``(id, spam_score, ham_score, prediction)`` for every message in ``docs``.

    A score is the log prior plus the log weights of all tokens; spam wins
    only when strictly higher, and a message without tokens is decided by
    the priors.
    """
    sums = (token_scores(model, docs).groupBy("id")
            .agg(F.sum("log_spam").alias("s"), F.sum("log_ham").alias("h")))
    scored = docs.select("id").join(sums, "id", "left")
    spam = F.lit(math.log(model.spam_prior)) + F.coalesce("s", F.lit(0.0))
    ham = F.lit(math.log(model.ham_prior)) + F.coalesce("h", F.lit(0.0))
    return scored.select("id", spam.alias("spam_score"), ham.alias("ham_score"),
                         F.when(spam > ham, F.lit("spam")).otherwise(F.lit("ham")).alias("prediction"))


def running_scores(model: NaiveBayesModel, docs: DataFrame) -> DataFrame:
    """Both class scores after each token: ``(id, pos, token, spam_score, ham_score, in_spam)``."""
    w = Window.partitionBy("id").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    scores = token_scores(model, docs)
    return scores.select(
        "id", "pos", "token",
        (F.lit(math.log(model.spam_prior)) + F.sum("log_spam").over(w)).alias("spam_score"),
        (F.lit(math.log(model.ham_prior)) + F.sum("log_ham").over(w)).alias("ham_score"),
        "in_spam")


def evidence(model: NaiveBayesModel, docs: DataFrame) -> DataFrame:
    """Per message: distinct flagged tokens in order and their share of its tokens.

    A token is flagged when it occurred in a training spam message or the
    running spam score after it exceeds the running ham score.  ``percent``
    is 100 * flagged / tokens rounded half to even to one decimal, null when
    nothing is flagged.
    """
    running = running_scores(model, docs)
    flag = F.col("in_spam") | (F.col("spam_score") > F.col("ham_score"))
    per_doc = running.groupBy("id").agg(
        F.array_sort(F.collect_set(F.when(flag, F.col("token")))).alias("flagged"),
        F.count(F.lit(1)).alias("n_tokens"))
    out = docs.select("id").join(per_doc, "id", "left")
    flagged = F.coalesce("flagged", F.array().cast("array<string>"))
    percent = F.when(F.size(flagged) > 0,
                     F.bround(F.lit(100.0) * F.size(flagged) / F.col("n_tokens"), 1))
    return out.select("id", flagged.alias("flagged"), percent.alias("percent"))


def mark_terms(docs: DataFrame, flagged: DataFrame, open_mark: str = "[",
               close_mark: str = "]") -> DataFrame:
    """Rewrite each message with its flagged tokens marked.

    ``docs`` has ``id, text, tokens``; ``flagged`` has ``id, flagged``.  With
    nothing flagged the original text is kept (null stays null); otherwise
    the tokens are joined by single blanks, flagged ones between the marks.
    """
    joined = docs.join(flagged, "id", "left")
    marks = F.coalesce("flagged", F.array().cast("array<string>"))
    rebuilt = F.array_join(
        F.transform("tokens", lambda t: F.when(F.array_contains(marks, t),
                                               F.concat(F.lit(open_mark), t, F.lit(close_mark)))
                                         .otherwise(t)), " ")
    return joined.select("id", F.when(F.size(marks) > 0, rebuilt).otherwise(F.col("text"))
                               .alias("marked"))
