"""Score text quality from a document classifier and what is known of its site.

A logistic model judges each document by its form.  Sites, and sections
within sites, get the share of good documents that their own documents
suggest, drawn towards the section's site and the site's corpus by as much as
the groups differ among themselves (hierarchical empirical Bayes).  A sparse
site therefore counts like the corpus, a large one like itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.llm.common import split_words, text_slices
from skein.llm.compression import repeated_words
from skein.session import ensure_checkpoint_dir

TRAINING_ROWS = 50_000
SHARES = (r"[#*$%&|<>=~^{}\\]", "!", r"[0-9]", r"\p{Lu}")


def form(texts: pa.Array) -> np.ndarray:
    """What a text looks like, a row per text: shares of kinds of characters and of repeated words, length."""
    codes, bounds, words = split_words(texts)
    n_words = np.diff(bounds)
    chars = np.maximum(pc.utf8_length(texts).to_numpy(zero_copy_only=False), 1)
    shares = [pc.count_substring_regex(texts, kind).to_numpy(zero_copy_only=False) / chars for kind in SHARES]
    again = np.concatenate([[0], np.cumsum(codes[1:] == codes[:-1]), [0]])[:max(len(codes), 1)]
    adjacent = np.where(n_words > 1, again[np.maximum(bounds[1:] - 1, 0)] - again[np.minimum(bounds[:-1], len(again) - 1)], 0)
    per_word = np.maximum(n_words, 1)
    return np.column_stack([*[np.sqrt(s) for s in shares], adjacent / per_word,
                            repeated_words(codes, bounds, len(words)) / per_word,
                            np.minimum(chars / per_word, 50) / 10, np.log1p(n_words) / 10])


def fit_logistic(x: np.ndarray, good: np.ndarray, ridge: float = 1e-2, steps: int = 25) -> np.ndarray:
    """Weights, the constant last, by Newton's method with a ridge penalty."""
    x = np.column_stack([x, np.ones(len(x))])
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (good - p) - ridge * weights
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights)), slope)
    return weights


def concentration(groups: DataFrame, parent: str) -> float:
    """How many documents of its own a group needs to count as much as its parent.

    By moments: the spread of the groups' shares around ``parent`` beyond what
    chance gives, as the size of a Beta prior.
    """
    chance = F.col(parent) * (1 - F.col(parent))
    spread, noise, usual, total = groups.agg(
        F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - F.col(parent), 2)),
        F.sum(chance), F.sum(F.col("n") * chance), F.sum("n")).first()
    if not total:
        return 1.0
    return float(np.clip(usual / max(spread - noise, 1e-6 * total) - 1, 1, 1e6))


def score_quality(docs: DataFrame, labels: DataFrame, site: str = "source", section: str = "lang",
                  least: float = 0.5, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Probability that each row of ``docs(doc_id, text, site, section)`` is good text.

    ``labels(doc_id, quality)`` holds 1 for good and 0 for bad documents; at
    most ``training_rows`` of them, chosen by a hash of the id, train the
    document classifier.  Site and section shares count all documents.
    Returns ``(doc_id, text_hash, site, section, evidence, prior, probability,
    kept)``: ``text_hash`` tells rows with equal ids apart; then come the
    classifier's log odds, the section's share of good documents, both
    combined, and whether that reaches ``least``.  Null sites and sections
    are groups of their own, null texts are empty, repeated rows count each
    time, null ids pass through, an empty table gives no rows.  Without
    usable labels of both kinds every document is as good as the next:
    evidence 0, kept.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    chosen = docs.select("doc_id", F.col(site).alias("site"), F.col(section).alias("section"),
                         F.xxhash64("text").alias("text_hash"), "text")

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                rows = pa.array(list(form(part.column("text"))), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*part.columns[:4], rows],
                                                 names=["doc_id", "site", "section", "text_hash", "form"])

    kinds = [f"{f.name} {f.dataType.simpleString()}" for f in chosen.schema.fields[:4]]
    seen = chosen.mapInArrow(look, ", ".join([*kinds, "form array<double>"])).checkpoint()

    known = (labels.select(F.col("doc_id").alias("known_id"), "quality").filter("quality in (0, 1)").distinct()
             .join(seen, F.col("known_id") == F.col("doc_id"))
             .orderBy(F.xxhash64("known_id"), "known_id", "quality").limit(training_rows)
             .select("form", "quality").toPandas())
    if known["quality"].nunique() == 2:
        weights = fit_logistic(np.stack(known["form"]), known["quality"].to_numpy(np.float64))
        usual = float(known["quality"].mean())
    else:
        weights, usual = np.zeros(len(SHARES) + 5), 0.5

    odds = sum((F.get("form", i) * float(w) for i, w in enumerate(weights[:-1])), F.lit(float(weights[-1])))
    judged = (seen.withColumn("evidence", odds).drop("form")
              .withColumn("good", 1 / (1 + F.exp(-F.col("evidence")))))
    sections = judged.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum("good").alias("good"))
    sites = sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    total, good = sites.agg(F.sum("n"), F.sum("good")).first()
    sites = sites.withColumn("overall", F.lit((good or 0.0) / (total or 1)))
    pull = concentration(sites, "overall")
    sites = sites.select(F.col("site").alias("own_site"),
                         ((F.col("good") + pull * F.col("overall")) / (F.col("n") + pull)).alias("site_share"))
    sections = sections.join(sites, F.col("site").eqNullSafe(F.col("own_site"))).drop("own_site")
    pull = concentration(sections, "site_share")
    sections = sections.select(
        F.col("site").alias("own_site"), F.col("section").alias("own_section"),
        ((F.col("good") + pull * F.col("site_share")) / (F.col("n") + pull)).alias("prior"))

    share = F.greatest(F.least("prior", F.lit(1 - 1e-6)), F.lit(1e-6))
    combined = F.col("evidence") + F.log(share / (1 - share)) - float(np.log(usual / (1 - usual)))
    return (judged.join(sections, F.col("site").eqNullSafe(F.col("own_site"))
                        & F.col("section").eqNullSafe(F.col("own_section")))
            .withColumn("probability", 1 / (1 + F.exp(-combined)))
            .select("doc_id", "text_hash", "site", "section", "evidence", "prior", "probability",
                    (F.col("probability") >= least).alias("kept")))


def keep_good(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """``docs`` without the rows that score as bad text; rows that share id and text share the verdict."""
    bad = (score_quality(docs, labels, **options).filter(~F.col("kept"))
           .select(F.col("doc_id").alias("bad_id"), F.col("text_hash").alias("bad_hash")).distinct())
    return docs.join(bad, F.col("doc_id").eqNullSafe(F.col("bad_id"))
                     & (F.xxhash64(docs["text"]) == F.col("bad_hash")), "left_anti")
