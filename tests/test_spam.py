"""Naive Bayes spam filter: split, tokens, model, scores, evidence, report."""

from __future__ import annotations

import math

import pytest
from oracle import check_against_sql

from skein.operators import bayes
from skein.plans import spam as plans

CASES = [
    (plans.ordered_split, plans.ORDERED_SPLIT_SQL),
    (plans.tokenize_messages, plans.TOKENIZE_MESSAGES_SQL),
    (plans.remove_stop_words, plans.REMOVE_STOP_WORDS_SQL),
    (plans.spam_vocabulary, plans.SPAM_VOCABULARY_SQL),
    (plans.fit_naive_bayes, plans.FIT_NAIVE_BAYES_SQL),
    (plans.predict_naive_bayes, plans.PREDICT_NAIVE_BAYES_SQL),
    (plans.running_class_scores, plans.RUNNING_CLASS_SCORES_SQL),
    (plans.spam_evidence, plans.SPAM_EVIDENCE_SQL),
    (plans.mark_spam_terms, plans.MARK_SPAM_TERMS_SQL),
    (plans.spam_report, plans.SPAM_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_small(spark, sf_small, job, sql):
    check_against_sql(job(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd_dir, job, sql):
    check_against_sql(job(spark, odd_dir), odd_dir, sql)


@pytest.fixture()
def worked(spark):
    # Made-up training and test messages for a hand-computed model.
    train = spark.createDataFrame(
        [(1, "spam", "win cash win"), (2, "spam", "win the prize"), (3, "ham", "see the cash"),
         (4, "ham", "see you"), (5, "ham", "hello you")], "id bigint, class string, text string")
    test = spark.createDataFrame(
        [(11, None, "win the hello"), (12, None, "hello the win"), (13, None, "see cash"),
         (14, None, "")], "id bigint, class string, text string")
    model = bayes.fit(bayes.prepare(train, "id", "class", "text"))
    return model, bayes.prepare(test, "id", "class", "text")


def test_worked_model(worked):
    model, _ = worked
    assert (model.spam_prior, model.ham_prior) == (0.4, 0.6)
    weights = {r.word: (r.spam_weight, r.ham_weight) for r in model.words.collect()}
    expected = {"win": (1.0, 0.2), "cash": (0.5, 0.4), "prize": (0.5, 0.2),
                "see": (0.25, 0.6), "you": (0.25, 0.6), "hello": (0.25, 0.4)}
    assert weights.keys() == expected.keys()
    for word, (s, h) in expected.items():
        assert weights[word] == pytest.approx((s, h))


def test_worked_predictions_and_evidence(worked):
    model, test = worked
    pred = {r.id: r for r in bayes.predict(model, test).collect()}
    odds = {i: math.exp(r.spam_score - r.ham_score) for i, r in pred.items()}
    assert odds[11] == pytest.approx(2.0833, abs=1e-4)
    assert odds[12] == pytest.approx(2.0833, abs=1e-4)
    assert odds[13] == pytest.approx(0.3472, abs=1e-4)
    assert odds[14] == pytest.approx(0.6667, abs=1e-4)
    assert [pred[i].prediction for i in (11, 12, 13, 14)] == ["spam", "spam", "ham", "ham"]
    ev = {r.id: (r.flagged, r.percent) for r in bayes.evidence(model, test).collect()}
    assert ev[11] == (["hello", "the", "win"], 100.0)
    assert ev[12] == (["win"], 33.3)
    assert ev[13] == (["cash"], 50.0)
    assert ev[14] == ([], None)
    marked = {r.id: r.marked for r in bayes.mark_terms(test, bayes.evidence(model, test)).collect()}
    assert marked[12] == "hello the [win]"
    assert marked[14] == ""


def test_one_class_training_is_rejected(spark):
    train = spark.createDataFrame([(1, "ham", "a b")], "id bigint, class string, text string")
    with pytest.raises(bayes.OneClassTrainingData):
        bayes.fit(bayes.prepare(train, "id", "class", "text"))


def test_tokens_cover_scripts(spark):
    # Made-up text mixing scripts, currency and punctuation.
    df = spark.createDataFrame([(1, "WIN £1000 Привет, café_bar!"), (2, None)], "id bigint, text string")
    rows = {r.id: r.tokens for r in bayes.prepare(
        df.selectExpr("id", "'x' AS class", "text"), "id", "class", "text").collect()}
    assert rows[1] == ["win", "1000", "привет", "café_bar"]
    assert rows[2] == []


def test_ordered_split_is_partition_independent(spark, sf_medium):
    df = plans.messages(spark, sf_medium).select("message_id")
    first = {tuple(r) for r in bayes.ordered_split(df, "message_id").collect()}
    again = {tuple(r) for r in bayes.ordered_split(df.repartition(13), "message_id").collect()}
    assert first == again
    n = len(first)
    assert sum(1 for _, s in first if s == "train") == math.floor(0.8 * n)
