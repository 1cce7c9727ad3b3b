"""The backoff model against one counted in plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from skein.llm import backoff

END = "</s>\n"


class PlainModel:
    """The same model with all counts in dictionaries."""

    def __init__(self, docs: list[tuple], order: int):
        self.counts, self.after = [Counter() for _ in range(order)], defaultdict(set)
        self.order = order
        for _, text, held_out in docs:
            line = self.line(text)
            for at in range(1, len(line)) if held_out is False else ():
                self.counts[0][line[at:at + 1]] += 1
                for length in range(2, min(order, at + 1) + 1):
                    gram = line[at - length + 1:at + 1]
                    self.counts[length - 1][gram] += 1
                    self.after[gram[:-1]].add(gram[-1])
        self.kept = [backoff.kept_shares(np.array([sum(n == r for n in c.values()) for r in range(1, 7)], float))
                     for c in self.counts]
        self.tokens, self.words = sum(self.counts[0].values()), len(self.counts[0])
        kept = sum(self.discounted(g) for g in self.counts[0])
        self.total = self.tokens + (self.tokens - kept < 1e-9)
        self.unknown = 1 - kept / self.total

    @staticmethod
    def line(text: str | None) -> tuple:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return ("<s>\n", *re.findall(r"[^\x20\x09-\x0D]+", lowered), END)

    def discounted(self, gram: tuple) -> float:
        count = self.counts[len(gram) - 1][gram]
        return count * self.kept[len(gram) - 1][min(count, 6)]

    @cache
    def context(self, context: tuple) -> tuple[float, float]:
        grams = [(*context, word) for word in self.after[context]]
        total, kept = sum(self.counts[len(context)][g] for g in grams), sum(map(self.discounted, grams))
        total += kept > total - 1e-9
        return total, (1 - kept / total) / (1 - sum(self.probability(g[1:]) for g in grams))

    def probability(self, gram: tuple) -> float:
        if len(gram) == 1:
            return self.discounted(gram) / self.total if gram in self.counts[0] else self.unknown
        if gram[:-1] not in self.after:
            return self.probability(gram[1:])
        total, weight = self.context(gram[:-1])
        return (self.discounted(gram) / total if gram in self.counts[len(gram) - 1]
                else weight * self.probability(gram[1:]))

    def scores(self, text: str | None) -> tuple:
        line = self.line(text)
        known = [self.counts[0][(w,)] for w in line[1:]]
        base = sum(math.log10((c + 0.1) / (self.tokens + 0.1 * (self.words + 1))) for c in known)
        own = sum(math.log10(self.probability(line[max(0, at - self.order + 1):at + 1])) for at in range(1, len(line)))
        return len(known), sum(c > 0 for c in known), self.tokens, base, own


def made_up_docs() -> list[tuple]:
    draw = random.Random(4)
    words = [f"w{int(draw.paretovariate(0.7))}" for _ in range(4000)]
    docs = [(i, " ".join(draw.choices(words, k=draw.randrange(1, 60))), i % 5 == 0) for i in range(150)]
    return docs + [(200, None, False), (201, "", True), (202, " \t\n", False), (203, "W1 w1\x0bÀ W2 w2", None),
                   (204, "never seen before", True), (None, "w1 w2 w3", False), (1, "w2 w2 w2", False)]


def scored(spark, docs: list[tuple], order: int) -> list[tuple]:
    return [tuple(r) for r in backoff.score_texts(
        spark.createDataFrame(docs, "doc_id long, text string, held_out boolean"), order).collect()]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_plain_model(spark, monkeypatch, order):
    monkeypatch.setattr(backoff, "PART_GRAMS", 1000)
    docs = made_up_docs()
    model = PlainModel(docs, order)
    expected = sorted(((i, h, *model.scores(text)) for i, text, h in docs), key=repr)
    found = sorted(scored(spark, docs, order), key=repr)
    assert [r[:5] for r in found] == [r[:5] for r in expected]
    assert np.allclose([r[5:] for r in found], [r[5:] for r in expected], rtol=1e-10)


def test_probabilities_after_a_context_add_up():
    model = PlainModel(made_up_docs(), 3)
    for context in [("w1",), ("w1", "w2"), ("<s>\n",), ("<s>\n", "w1"), ("nowhere",)]:
        everything = [*model.counts[0], ("never seen",)]
        assert math.isclose(sum(model.probability((*context, *w)) for w in everything), 1, rel_tol=1e-9)


def test_held_out_texts_are_likelier_than_by_single_words(spark):
    """The made-up texts repeat one phrase, which the model should have learnt."""
    docs = [(i, f"the cat sat on the mat {i % 7}", i % 10 == 0) for i in range(200)]
    held = [r for r in scored(spark, docs, 2) if r[1]]
    assert len(held) == 20 and all(score > base for *_, base, score in held)


def test_without_texts_to_learn_from(spark):
    assert scored(spark, [], 2) == []
    assert scored(spark, [(1, "a b", True)], 2)[0][:5] == (1, True, 3, 0, 0)
