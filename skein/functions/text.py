"""Text expressions: lexicon matching, tokenizing and stop words.

All are built from Spark's own string and higher-order array functions, so
they run inside generated code without a Python round trip.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters, digits and underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]+"

# Neutral English words dropped before training the spam model.
STOP_WORDS = ("and", "the", "in", "to", "of", "a", "an", "is", "it", "on", "with", "for")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mentions_any(text: Column | str, terms: Sequence[str]) -> Column:
    """True when the lower-cased text contains any term as a substring.

    Terms are matched as given (expected lower-case), so inflected forms
    that keep the term's stem match.  Null text and an empty lexicon match
    nothing.  The test is a chain of ``contains`` calls, which stays inside
    generated code.
    """
    if not terms:
        return F.lit(False)
    lowered = F.lower(_col(text))
    cond = None
    for term in terms:
        test = lowered.contains(term)
        cond = test if cond is None else (cond | test)
    return F.coalesce(cond, F.lit(False))


def tokenize(text: Column | str) -> Column:
    """Lower-cased tokens in order, repeats kept; null text gives no tokens."""
    tokens = F.transform(F.regexp_extract_all(_col(text), F.lit(TOKEN_PATTERN), 0), F.lower)
    return F.coalesce(tokens, F.array().cast("array<string>"))


def remove_stop_words(tokens: Column | str, words: Sequence[str] = STOP_WORDS) -> Column:
    """Tokens without the stop words, keeping order and repeats of the rest."""
    stop = F.array(*[F.lit(w) for w in words])
    return F.filter(_col(tokens), lambda t: ~F.array_contains(stop, t))


def build_lexicon(names: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct lower-cased terms from the name columns ``cols``; blank names are left out."""
    return (names.select(F.explode(F.array(*[F.col(c) for c in cols])).alias("term"))
                 .filter(~F.col("term").rlike(r"^\p{IsWhite_Space}*$"))
                 .select(F.lower("term").alias("term"))
                 .distinct())
