"""Operators on the corpus as a whole: mixing, sharding, decontamination, n-gram join, preferences.

All texts and chat turns here are made up for the tests.
"""

from __future__ import annotations

import itertools
import random
import time
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from skein.llm import decontamination, mixing, ngram_join, preferences, sharding

RNG = random.Random(8)
WORDS = ["".join(RNG.choices("abcdefghijklmnop", k=5)) for _ in range(3000)]


def _text(n, rng=RNG):
    return " ".join(rng.choices(WORDS, k=n))


def _docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("node", F.lit("clash"))


# -- mixing -----------------------------------------------------------------

def _awards(targets, seats):
    """Sainte-Laguë seat by seat."""
    won = Counter()
    for _ in range(seats):
        won[max(sorted(targets), key=lambda s: targets[s] / (2 * won[s] + 1))] += 1
    return won


def test_quotas_follow_highest_quotients(spark):
    targets = {f"s{i}": float(t) for i, t in enumerate([913, 402, 77, 230, 5, 41, 600])}
    frame = spark.createDataFrame(list(targets.items()), "lane string, target double")
    quotas = {r.lane: r.blocks for r in mixing.shard_quotas(frame, 10, 4).collect()}
    seats = round(sum(targets.values()) / 10)
    for shard in range(4):
        won = _awards(targets, seats * (shard + 1) // 4)
        assert {lane: blocks[shard] for lane, blocks in quotas.items()} == {s: won[s] for s in targets}


def test_targets_stop_and_reshare(spark):
    frame = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 90), ("d", 0)], "lane string, source_size long")
    got = {r.lane: r.target for r in mixing.target_words(frame).collect()}
    assert got["a"] == 30 and got["d"] == 0
    assert abs(sum(got.values()) - 1100) < 1e-6 and got["b"] <= 3000 and got["c"] <= 270


def test_mix_takes_close_to_target(spark):
    rows = [(i, s, RNG.randint(0, 900)) for i, s in enumerate(RNG.choices(["a", "a", "b", "c", None], k=500))]
    rows += [(None, "a", None), (7, "b", 5000), (7, "b", 5000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long").withColumn("target", F.lit("x"))
    mixed = mixing.mix_sources(docs, block_words=16).collect()
    assert len(mixed) == len(rows) and all(r.taken <= 3 * (r["size"] or 0) for r in mixed)
    for _, group in itertools.groupby(sorted(mixed, key=lambda r: r.source or "~"), key=lambda r: r.source):
        group = list(group)
        assert abs(sum(r.taken for r in group) - group[0].target) <= 32
    assert mixing.mix_sources(docs.limit(0)).count() == 0


# -- sharding ---------------------------------------------------------------

def test_matrix_has_exact_margins_and_the_right_mean():
    draws = [sharding.communication_matrix([30, 0, 70], [50, 25, 25], s) for s in range(400)]
    for matrix in draws:
        assert [sum(r) for r in matrix] == [30, 0, 70] and [sum(c) for c in zip(*matrix)] == [50, 25, 25]
    assert abs(np.mean([m[0][0] for m in draws]) - 15) < 0.5
    assert abs(np.var([m[0][0] for m in draws]) - 30 * 0.25 * 70 / 99) < 1.2
    assert sharding.draw_hypergeometric(np.random.default_rng(1), 10**11, 10**11, 10**9) > 4 * 10**8


def test_shards_are_even_and_gapless(spark):
    rows = [(i, f"t{i % 7}") for i in range(1003)] + [(None, None), (5, "same"), (5, "same")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("slot", F.lit("old"))
    found = sharding.shuffle_into_shards(docs, 7, seed=3).collect()
    shards = {s: sorted(r.slot for r in found if r.shard == s) for s in range(7)}
    assert all(slots == list(range(len(slots))) for slots in shards.values())
    assert {len(s) for s in shards.values()} <= {143, 144}
    assert Counter((r.doc_id, r.text) for r in found) == Counter(rows)
    again = sharding.shuffle_into_shards(docs.repartition(5), 7, seed=3).collect()
    assert Counter(found) == Counter(again)
    assert sharding.shuffle_into_shards(docs.limit(0)).count() == 0


# -- decontamination --------------------------------------------------------

def test_passages_are_found_despite_replaced_words(spark):
    items = [_text(n) for n in (13, 20, 45)]
    rows, expected = [], set()
    for i, (item, changes) in enumerate(itertools.product(range(3), range(4))):
        words = items[item].split()
        for place in RNG.sample(range(len(words)), min(changes, 1 + item)):
            words[place] = "changed"
        rows.append((i, f"{_text(30)} {' '.join(words).upper()}, {_text(40)}"))
        expected.add((i, item))
    rows += [(50 + i, _text(200)) for i in range(20)] + [(None, items[2]), (90, None), (91, ""), (92, items[1]), (92, items[1])]
    benchmark = spark.createDataFrame([*enumerate(items), (8, None), (9, "two words")], "item_id long, text string")
    found = decontamination.find_overlaps(_docs(spark, rows), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected | {(None, 2), (92, 1)}
    kept = decontamination.remove_contaminated(_docs(spark, rows), benchmark)
    assert {r.doc_id for r in kept.collect()} == {50 + i for i in range(20)} | {90, 91}


def test_no_placement_of_replaced_words_hides_a_passage(spark):
    items = {n: [f"w{n}x{i}" for i in range(n)] for n in range(6, 21)}
    rows = [(n * 10_000 + i, " ".join("changed" if place in changed else word for place, word in enumerate(words)))
            for n, words in items.items()
            for i, changed in enumerate(itertools.combinations(range(n), n // 5))]
    benchmark = spark.createDataFrame([(n, " ".join(words)) for n, words in items.items()], "item_id long, text string")
    found = decontamination.find_overlaps(_docs(spark, rows), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i // 10_000) for i, _ in rows}


def test_short_items_are_found_as_runs_and_remove_nothing(spark):
    rows = [(1, "Say: yes, it IS so."), (2, "is it so? yes"), (3, "yes it is yes it is"), (4, None), (None, "yes")]
    benchmark = spark.createDataFrame([(1, "Yes!"), (2, "it is"), (3, "one two three"), (4, ""), (None, "it is so")],
                                      "item_id long, text string")
    found = decontamination.find_overlaps(_docs(spark, rows), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.place, r.length, r.matched) for r in found} == {
        (1, 1, 1, 1, 1), (1, 2, 2, 2, 2), (1, None, 2, 3, 3), (2, 1, 3, 1, 1), (3, 1, 0, 1, 1), (3, 2, 1, 2, 2),
        (None, 1, 0, 1, 1)}
    assert decontamination.remove_contaminated(_docs(spark, rows), benchmark).count() == len(rows)


# -- n-gram join ------------------------------------------------------------

def _shingles(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_links_equal_brute_force(spark):
    base, rows = _text(200).split(), []
    for i in range(60):
        words = list(base)
        for place in RNG.sample(range(200), i % 8):
            words[place] = f"new{i}"
        rows.append((i, " ".join(words)))
    rows += [(100 + i, _text(RNG.randint(1, 60))) for i in range(60)] + [(200, rows[3][1]), (201, "one two"), (202, "one  two")]
    sets = [(i, _shingles(t)) for i, t in rows]
    links = Counter({i: 0 for i, _ in rows})
    for (i, a), (j, b) in itertools.combinations(sets, 2):
        if len(a & b) >= 0.8 * len(a | b):
            links.update((i, j))
    found = {r.doc_id: r for r in ngram_join.join_ngrams(_docs(spark, rows)).collect()}
    assert {i: r.n_links for i, r in found.items()} == dict(links)
    assert found[200].class_id == found[3].class_id and found[202].class_id == 201
    assert found[100].class_id == 100


def test_join_of_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " "), (None, "a b"), (5, "a b"), (5, "a b"), (6, _text(40_000))]
    found = ngram_join.join_ngrams(_docs(spark, rows))
    assert Counter((r.doc_id, r.class_id, r.n_links) for r in found.collect()) == Counter(
        [(1, 1, 2), (2, 1, 2), (3, 1, 2), (None, 5, 2), (5, 5, 2), (5, 5, 2), (6, 6, 0)])
    assert sorted(r.doc_id for r in ngram_join.keep_first_of_class(_docs(spark, rows)).collect()) == [1, 5, 6]
    assert ngram_join.join_ngrams(_docs(spark, []).limit(0)).count() == 0


def test_batches_of_a_few_words():
    for text, number in [("", 0), ("a", 1), ("a b", 1), ("a b c", 1), ("a b c d", 1), ("a b c d e f", 2)]:
        hashes, bounds, _ = ngram_join.shingles(pa.array([text]))
        assert len(hashes) == number and list(bounds) == [0, number]


def test_join_of_short_texts_in_batches_of_their_own(spark):
    rows = [(1, "a b"), (2, "a b c"), (3, "a  b"), (4, "a b c d")]
    alone = spark.createDataFrame(spark.sparkContext.parallelize(rows, 4), "doc_id long, text string")
    assert {tuple(r) for r in ngram_join.join_ngrams(alone).collect()} == {(1, 1, 1), (2, 2, 0), (3, 1, 1), (4, 4, 0)}
    assert {r.doc_id for r in ngram_join.keep_first_of_class(alone).collect()} == {1, 2, 4}


def test_connected_texts_are_not_compared_again():
    def seconds(other_texts):
        n = 8000
        signatures = np.zeros((n, ngram_join.VALUES), np.uint16)
        signatures[n - other_texts:] = 1 + np.arange(other_texts)[:, None]
        batch = pa.RecordBatch.from_pydict({
            "cell": np.zeros(n, np.int64), "node": np.arange(n), "part": np.zeros(n, np.int32),
            "same": np.ones(n, bool), "signature": pa.array([row.tobytes() for row in signatures], pa.binary())})
        start = time.process_time()
        links = pa.Table.from_batches(ngram_join._candidate_links(iter([batch])))
        took = time.process_time() - start
        assert links.num_rows == n - 1 - other_texts
        return took

    # A single text apart from the rest has to be compared with each of them.
    assert 2 * seconds(0) < seconds(1)


def test_pruning_bounds():
    assert ngram_join.least_agreements(32) < 0.8 * 32 < 32
    assert ngram_join.least_agreements(128) / 128 > ngram_join.least_agreements(32) / 32


# -- preferences ------------------------------------------------------------

def test_shared_turns_become_the_prompt(spark):
    turns = [(1, s, 0, "user", "Hi") for s in ("chosen", "rejected")]
    turns += [(1, "chosen", 1, "assistant", "Hello!"), (1, "rejected", 1, "assistant", "What?"),
              (1, "rejected", 2, "user", None), (1, "chosen", 1, "assistant", "Hello!"), (1, "other", 3, "user", "x"),
              (2, "chosen", None, None, "late"), (None, "rejected", 0, "assistant", "alone")]
    frame = spark.createDataFrame(turns, "pair_id long, side string, turn long, role string, text string")
    rows = {r.pair_id: r for r in preferences.format_preferences(frame.withColumn("part", F.lit("x"))).collect()}
    one = rows[1]
    assert one.prompt == "<|user|>\nHi<|end|>\n" and one.shared_turns == 1
    assert one.chosen == "<|assistant|>\nHello!<|end|>\n"
    assert [one.chosen[s.start:s.end] for s in one.chosen_spans] == ["Hello!<|end|>"]
    assert [one.rejected[s.start:s.end] for s in one.rejected_spans] == ["What?<|end|>"]
    assert rows[2].chosen == "<|unknown|>\nlate<|end|>\n" and rows[2].prompt == ""
    assert rows[None].rejected_spans and preferences.format_preferences(frame.limit(0)).count() == 0


def test_long_conversations_continue_in_parts(spark):
    frame = (spark.range(50).select(F.lit(1).alias("pair_id"), F.col("id").alias("turn"), F.lit("user").alias("role"),
                                    F.col("id").cast("string").alias("text"))
             .withColumn("side", F.explode(F.array(F.lit("chosen"), F.lit("rejected")))))
    parts = preferences.format_preferences(frame, turns_per_part=8).orderBy("part").collect()
    whole = preferences.format_preferences(frame).first()
    assert len(parts) == 7 and "".join(p.prompt for p in parts) == whole.prompt and whole.chosen == ""


def test_links_of_rows_that_share_an_id_or_have_none(spark):
    rng = random.Random(12)
    texts = [_text(60, rng) for _ in range(3)]
    near = [t + " " + _text(2, rng) for t in texts]
    rows = [(1, texts[0]), (2, near[0]), (1, texts[1]), (3, near[1]), (None, texts[2]), (None, near[2]),
            (None, _text(50, rng)), (None, _text(50, rng))]
    found = sorted(((r.doc_id, r.class_id, r.n_links) for r in ngram_join.join_ngrams(_docs(spark, rows)).collect()),
                   key=repr)
    assert found == sorted([(1, 1, 1), (2, 1, 1), (1, 1, 1), (3, 1, 1), (None, None, 1), (None, None, 1),
                            (None, None, 0), (None, None, 0)], key=repr)
    kept = [(r.doc_id, r.text) for r in ngram_join.keep_first_of_class(_docs(spark, rows)).collect()]
    assert len(kept) == 5 and {t for i, t in kept if i == 1} == {texts[0], texts[1]}
    assert sum(t in (texts[2], near[2]) for _, t in kept) == 1


def test_written_shards_hold_whole_rows(spark, scratch):
    rows = [(i % 40 or None, _text(i % 7) if i % 5 else None) for i in range(100)] + [(1, "same")] * 30
    path = f"{scratch}/written-shards"
    sharding.write_shards(_docs(spark, rows), path, 4)
    back = spark.read.parquet(path).collect()
    assert sorted(((r.doc_id, r.text) for r in back), key=repr) == sorted(rows, key=repr)
    assert sorted((r.shard, r.slot) for r in back) == sorted(
        (s, i) for s, n in enumerate(sharding.even_sizes(130, 4)) for i in range(n))
