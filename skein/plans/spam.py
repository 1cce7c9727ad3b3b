"""Spam filter jobs over labelled messages.

Messages are ordered by id; the first 80 percent train the naive Bayes
model and the rest are classified.  Only the exact label ``spam`` is spam.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions import text as textfn
from skein.functions.text import tokenize
from skein.operators import bayes
from skein.session import ensure_checkpoint_dir
from skein.sources.tables import read_table

TRAIN_RATIO = 0.8


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "spam_messages")


def split_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(id, is_spam, text, tokens, split)`` for every message."""
    docs = bayes.prepare(messages(spark, data_dir), "message_id", "class", "text")
    return bayes.ordered_split(docs, "id", TRAIN_RATIO)


def _train_test(spark: SparkSession, data_dir: str):
    # Train and test both come from one numbering pass, stored once.
    ensure_checkpoint_dir(spark)
    split = split_messages(spark, data_dir).checkpoint(eager=True)
    train = split.filter(F.col("split") == "train")
    test = split.filter(F.col("split") == "test")
    return train, test


def _model_and_test(spark: SparkSession, data_dir: str):
    train, test = _train_test(spark, data_dir)
    return bayes.fit(train), test


def ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message with ``train`` (first 80 percent by id) or ``test``."""
    docs = messages(spark, data_dir).select("message_id")
    return bayes.ordered_split(docs, "message_id", TRAIN_RATIO).select("message_id", "split")


def tokenize_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case word tokens of each message, in order with repeats."""
    return messages(spark, data_dir).select("message_id", tokenize("text").alias("tokens"))


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's tokens without the stop words."""
    return messages(spark, data_dir).select(
        "message_id", textfn.remove_stop_words(tokenize("text")).alias("tokens"))


def spam_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-stop-word tokens of the training messages."""
    train, _ = _train_test(spark, data_dir)
    return bayes.vocabulary(train)


def fit_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word weights of the trained model plus the priors row (null word)."""
    model, _ = _model_and_test(spark, data_dir)
    return model.table()


def predict_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spam and ham scores and the predicted class of each test message."""
    model, test = _model_and_test(spark, data_dir)
    return bayes.predict(model, test).withColumnRenamed("id", "message_id")


def running_class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both class scores after each token of each test message."""
    model, test = _model_and_test(spark, data_dir)
    return (bayes.running_scores(model, test)
                 .select(F.col("id").alias("message_id"), F.col("pos").cast("int"), "token",
                         "spam_score", "ham_score"))


def spam_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words pointing to spam in each test message, and their share of its tokens."""
    model, test = _model_and_test(spark, data_dir)
    return bayes.evidence(model, test).withColumnRenamed("id", "message_id")


def mark_spam_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test message with its spam-indicating words marked."""
    model, test = _model_and_test(spark, data_dir)
    marked = bayes.mark_terms(test, bayes.evidence(model, test))
    return marked.withColumnRenamed("id", "message_id")


def spam_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-set totals of predicted spam and ham, and accuracy."""
    model, test = _model_and_test(spark, data_dir)
    predicted = bayes.predict(model, test).join(test.select("id", "is_spam"), "id")
    correct = (F.col("prediction") == F.lit("spam")) == F.col("is_spam")
    return predicted.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(F.col("prediction") == "spam").alias("predicted_spam"),
        F.count_if(F.col("prediction") == "ham").alias("predicted_ham"),
        F.avg(correct.cast("double")).alias("accuracy"))


# -- SQL statements ---------------------------------------------------------

_STOP = "('and', 'the', 'in', 'to', 'of', 'a', 'an', 'is', 'it', 'on', 'with', 'for')"

_SPLIT_CTE = r"""
m AS (
  SELECT message_id, text, coalesce(class = 'spam', false) AS is_spam,
         coalesce(regexp_extract_all(lower(text), '[\p{L}\p{N}_]+'), []) AS tokens,
         row_number() OVER (ORDER BY message_id) AS rn, count(*) OVER () AS n
  FROM spam_messages
), tr AS (SELECT * FROM m WHERE rn <= floor(0.8 * n)
), te AS (SELECT * FROM m WHERE rn > floor(0.8 * n))"""

_MODEL_CTE = _SPLIT_CTE + f""",
cls AS (
  SELECT count(*) FILTER (WHERE is_spam) AS ns, count(*) FILTER (WHERE NOT is_spam) AS nh FROM tr
), w AS (
  SELECT word, count(*) FILTER (WHERE is_spam) AS so, count(*) FILTER (WHERE NOT is_spam) AS ho
  FROM (SELECT is_spam, unnest(tokens) AS word FROM tr) WHERE word NOT IN {_STOP} GROUP BY word
), model AS (
  SELECT word, so, (so + 1.0) / (ns + 2) AS sw, (ho + 1.0) / (nh + 2) AS hw FROM w, cls
), tt AS (
  SELECT message_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) - 1 AS pos FROM te
), sc AS (
  SELECT tt.message_id, tt.pos, tt.token,
         ln(coalesce(model.sw, 1e-10)) AS ls, ln(coalesce(model.hw, 1e-10)) AS lh,
         coalesce(model.so, 0) > 0 AS in_spam
  FROM tt LEFT JOIN model ON tt.token = model.word
), pred AS (
  SELECT te.message_id, te.is_spam,
         ln(cls.ns / (cls.ns + cls.nh)) + coalesce(sum(sc.ls), 0) AS spam_score,
         ln(cls.nh / (cls.ns + cls.nh)) + coalesce(sum(sc.lh), 0) AS ham_score
  FROM te CROSS JOIN cls LEFT JOIN sc ON te.message_id = sc.message_id
  GROUP BY te.message_id, te.is_spam, cls.ns, cls.nh
), run AS (
  SELECT sc.message_id, sc.pos, sc.token, sc.in_spam,
         ln(cls.ns / (cls.ns + cls.nh)) + sum(sc.ls) OVER (PARTITION BY sc.message_id ORDER BY sc.pos
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS spam_score,
         ln(cls.nh / (cls.ns + cls.nh)) + sum(sc.lh) OVER (PARTITION BY sc.message_id ORDER BY sc.pos
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ham_score
  FROM sc CROSS JOIN cls
), ev AS (
  SELECT te.message_id, te.text, te.tokens,
         coalesce(list_sort(list_distinct(list(run.token) FILTER (
           WHERE run.in_spam OR run.spam_score > run.ham_score))), []) AS flagged,
         count(run.token) AS n_tokens
  FROM te LEFT JOIN run ON te.message_id = run.message_id
  GROUP BY te.message_id, te.text, te.tokens
)"""

ORDERED_SPLIT_SQL = "WITH " + _SPLIT_CTE + """
SELECT message_id, CASE WHEN rn <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS split FROM m
"""

TOKENIZE_MESSAGES_SQL = "WITH " + _SPLIT_CTE + " SELECT message_id, tokens FROM m"

REMOVE_STOP_WORDS_SQL = "WITH " + _SPLIT_CTE + f"""
SELECT message_id, list_filter(tokens, lambda t: t NOT IN {_STOP}) AS tokens FROM m
"""

SPAM_VOCABULARY_SQL = "WITH " + _SPLIT_CTE + f"""
SELECT DISTINCT word FROM (SELECT unnest(tokens) AS word FROM tr) WHERE word NOT IN {_STOP}
"""

FIT_NAIVE_BAYES_SQL = "WITH " + _MODEL_CTE + """
SELECT word, sw AS spam_weight, hw AS ham_weight FROM model
UNION ALL
SELECT NULL, ns / (ns + nh), nh / (ns + nh) FROM cls
"""

PREDICT_NAIVE_BAYES_SQL = "WITH " + _MODEL_CTE + """
SELECT message_id, spam_score, ham_score,
       CASE WHEN spam_score > ham_score THEN 'spam' ELSE 'ham' END AS prediction
FROM pred
"""

RUNNING_CLASS_SCORES_SQL = "WITH " + _MODEL_CTE + """
SELECT message_id, CAST(pos AS INTEGER) AS pos, token, spam_score, ham_score FROM run
"""

SPAM_EVIDENCE_SQL = "WITH " + _MODEL_CTE + """
SELECT message_id, flagged,
       CASE WHEN len(flagged) > 0 THEN round_even(100.0 * len(flagged) / n_tokens, 1) END AS percent
FROM ev
"""

MARK_SPAM_TERMS_SQL = "WITH " + _MODEL_CTE + """
SELECT message_id,
       CASE WHEN len(flagged) = 0 THEN text
            ELSE array_to_string(list_transform(tokens, lambda t: CASE WHEN list_contains(flagged, t)
                 THEN '[' || t || ']' ELSE t END), ' ') END AS marked
FROM ev
"""

SPAM_REPORT_SQL = "WITH " + _MODEL_CTE + """
SELECT count(*) AS test_rows,
       count(*) FILTER (WHERE spam_score > ham_score) AS predicted_spam,
       count(*) FILTER (WHERE NOT spam_score > ham_score) AS predicted_ham,
       avg(CASE WHEN (spam_score > ham_score) = is_spam THEN 1.0 ELSE 0.0 END) AS accuracy
FROM pred
"""
