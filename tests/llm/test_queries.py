"""The corpus jobs over a small folder of tables, held against plain Python versions of what they return."""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import corpus_pipeline
import pytest

from skein.llm import mixing, queries, quality

SPACE = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def docs(spark, sf_small):
    return spark.read.parquet(f"{sf_small}/documents.parquet").collect()


def test_mix_of_all_documents(spark, sf_small, docs):
    rows = {r.doc_id: r for r in queries.mix_documents(spark, sf_small).collect()}
    sizes = {d.doc_id: len(re.findall(SPACE, d.text or "")) for d in docs}
    assert {i: r["size"] for i, r in rows.items()} == sizes
    taken, whole, target = Counter(), Counter(), {}
    for d in docs:
        taken[d.source] += rows[d.doc_id].taken
        whole[d.source] += sizes[d.doc_id]
        target[d.source] = rows[d.doc_id].target
        assert rows[d.doc_id].taken <= 3 * sizes[d.doc_id]
    assert all(rows[d.doc_id].source_size == whole[d.source] for d in docs)
    assert abs(sum(target.values()) - sum(whole.values())) < 1e-3
    assert all(abs(taken[s] - target[s]) <= max(300, 0.02 * target[s]) for s in target)


def test_shards_of_all_documents(spark, sf_small, docs):
    rows = queries.shard_documents(spark, sf_small).collect()
    assert {(r.doc_id, r["size"], r.text_crc32) for r in rows} == {
        (d.doc_id, len((d.text or "").encode()) + 1, zlib.crc32((d.text or "").encode())) for d in docs}
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) == set(range(16))
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_measures_of_all_documents(spark, sf_small, docs):
    rows = {r.doc_id: r for r in queries.compression_verdicts(spark, sf_small).collect()}
    for d in docs:
        words, lines, seen, repeated = re.findall(SPACE, d.text or ""), 0, set(), set()
        for line in (d.text or "").split("\n"):
            lines += line in seen and bool(re.search(SPACE, line))
            seen.add(line)
        windows = Counter(zip(words, words[1:], words[2:]))
        for i, window in enumerate(zip(words, words[1:], words[2:])):
            if windows[window] > 1:
                repeated |= {i, i + 1, i + 2}
        r, failed = rows[d.doc_id], len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", d.text or "")), lines, len(repeated), failed)
        assert not (failed and r.kept)


def test_addresses_in_all_documents(spark, sf_small, docs):
    rows = {r.doc_id: r for r in queries.personal_data_spans(spark, sf_small).collect()}
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for d in docs:
        found = [f"email:{m.start()}:{m.end()}" for m in email.finditer(d.text or "")]
        r = rows[d.doc_id]
        assert r.n_email == len(found) and set(found) <= set(r.spans.split(","))
        if not r.n_ip + r.n_card + r.n_phone:
            assert r.base_sha256 == sha256(",".join(found).encode()).hexdigest()


def test_mixed_and_good_rows_keep_their_columns(spark, sf_small, docs):
    table = spark.read.parquet(f"{sf_small}/documents.parquet")
    mixed = mixing.apply_mix(table)
    assert mixed.columns == table.columns and set(mixed.collect()) <= set(docs)
    labels = spark.read.parquet(f"{sf_small}/labels.parquet")
    good = quality.keep_good(table, labels)
    kept = {r.doc_id for r in quality.score_quality(table, labels).filter("kept").collect()}
    assert good.columns == table.columns and Counter(good.collect()) == Counter(d for d in docs if d.doc_id in kept)


def test_pipeline_ends_in_even_shards_of_whole_documents(spark, sf_small, docs):
    rows = corpus_pipeline.run(spark, sf_small).collect()
    texts = {(d.doc_id, d.text) for d in docs}
    assert rows and all((r.doc_id, r.text) in texts for r in rows)
    sizes = Counter(r.shard for r in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert len({(r.shard, r.slot) for r in rows}) == len(rows)
