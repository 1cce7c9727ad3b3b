"""Operators that work on each text: licences, compression bands, personal data, token store, quality.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from skein.llm import compression, licenses, personal_data, quality, token_store

ODD = [(1, None), (2, ""), (3, " \n\t "), (None, "some words"), (5, "same"), (5, "same"), (7, "é😀 " * 30_000)]
SCHEMA = "doc_id long, text string"


def _docs(spark, rows):
    from pyspark.sql import functions as F
    return spark.createDataFrame(rows, SCHEMA).withColumn("n_words", F.lit("clash")).withColumn("place", F.lit(1))


@pytest.mark.parametrize("operator", [licenses.find_licenses, compression.compression_bands,
                                      personal_data.find_personal_data])
def test_odd_rows_give_one_row_each(spark, operator):
    assert operator(_docs(spark, ODD)).count() == len(ODD)
    assert operator(_docs(spark, [])).count() == 0


def test_licences_exact_and_misspelt(spark):
    found = {r.doc_id: r for r in licenses.find_licenses(_docs(spark, [
        (1, "Released under the MIT License. Again: under the mit license"),
        (2, "Licensd under the Apache Licence, Version 2.0 (the terms)"),
        (3, "cc-by-nc"), (4, "mitigation under licence"), (5, "GNU General Public License, version 3"),
    ])).collect()}
    assert (found[1].n_base, found[1].first_word, found[1].last_word, found[1].labels) == (2, 1, 6, "mit")
    assert (found[2].n_base, found[2].base_labels, found[2].labels) == (0, "", "apache-2")
    assert 0.9 < found[2].score < 1 and found[2].notices[0].first_word == 0
    assert (found[3].base_labels, found[4].labels, found[5].labels) == ("cc-by-nc", "", "gpl-3")


def test_adjoining_copies_of_a_notice_are_all_found():
    finder = licenses.NoticeFinder()
    for phrase, label in licenses.NOTICES.items():
        for gap in range(1, 9):
            text = f" {phrase}{' ' * gap}{phrase} "
            second = len(phrase) + gap + 1
            assert finder.find(text) == [(0, 1, len(phrase) + 1, label), (0, second, second + len(phrase), label)]
    # Made-up misspelling in the first copy.
    found = licenses.scan_text("GNU leser general public license, GNU lesser general public license", finder)
    assert (len(found["notices"]), found["score"]) == (2, 1.0)


def test_notices_in_a_long_text_take_time_in_proportion():
    finder, took = licenses.NoticeFinder(), []
    notice = "Licensd under the Apache License, Version 2.0; under the MIT license. "
    for copies in (5_000, 40_000):
        start = time.process_time()
        found = licenses.scan_text(notice * copies, finder)
        took.append(time.process_time() - start)
        assert (found["n_base"], found["last_word"]) == (2 * copies, 12 * copies - 4)
        assert found["notices"][-1]["last_word"] >= 12 * copies - 5
    assert took[1] < 24 * took[0]


def test_fitted_bands_reject_bad_texts_and_few_good_ones(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    bands = compression.fit_bands(docs, labels.filter("doc_id % 2 = 0"))
    judged = (compression.compression_bands(docs, bands).filter("NOT base_failed")
              .join(labels.filter("doc_id % 2 = 1"), "doc_id").groupBy("quality")
              .agg({"*": "count", "kept": "count_if"}).collect())
    rejected = {r.quality: 1 - r["count_if(kept)"] / r["count(1)"] for r in judged}
    assert rejected[0] > 0.5 and rejected[1] < 0.01
    assert compression.fit_bands(docs, labels.limit(0)) == compression.BANDS


def test_bands_use_all_labelled_texts(spark):
    rows = [(i, " ".join(f"{i * j * j % 9973:04d}" for j in range(73 + i % 30))) for i in range(1, 61)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.range(200_000).selectExpr("id AS doc_id", "1 AS quality")
    few = compression.fit_bands(docs, labels.filter("doc_id <= 60"))
    assert compression.fit_bands(docs, labels) == few != compression.BANDS


def test_compression_bands_and_measures(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(400)]
    prose = " ".join(rng.choices(words, k=900))
    noise = " ".join("".join(map(chr, rng.choices(range(33, 0x2FFF), k=8))) for _ in range(2000))
    block = " ".join(words[:60]) + "\n"
    rows = {r.doc_id: r for r in compression.compression_bands(
        _docs(spark, [(1, prose), (2, noise), (3, block * 40), (4, "a b c a b c d"), (5, "x\n\nx\n x")])).collect()}
    assert rows[1].kept and not rows[2].kept and not rows[3].kept
    assert not rows[2].base_failed and rows[2].ratio > 0.72 > rows[1].ratio > rows[3].ratio
    assert (rows[4].n_words, rows[4].n_repeat_words, rows[4].word_chars) == (7, 6, 7)
    assert rows[5].n_dup_lines == 1


def test_last_chunk_counts_by_its_bytes():
    rng = random.Random(5)
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(400)]
    prose = " ".join(rng.choices(words, k=3000)).encode()
    noise = bytes(rng.choices(range(33, 127), k=9000))
    size, compressor = compression.CHUNK_BYTES, zstandard.ZstdCompressor(level=3)
    share = lambda text: compression.compression(text, compressor)[1]
    assert share(prose[:size] + noise[:2 * size - 96]) == (2 * size - 96) / (3 * size - 96)
    assert share(prose[:size + 10]) == share(prose[:2 * size]) == share(noise[:size - 1]) == 0
    assert share(noise[:size] + prose[:size + 10]) == size / (2 * size + 10)


def test_personal_data_patterns():
    text = ("a@b.c@d.e x +1 (555) 010-9999 x 1.2.3.4.5 x 999.1.1.1 x 4111 1111-1111 1111 x "
            "4111111111111112 x +12345678")
    assert [(kind, text[a:b]) for kind, a, b in personal_data.pattern_spans(text)] == [
        ("email", "a@b.c"), ("ip", "1.2.3.4"), ("card", "4111 1111-1111 1111"), ("phone", "+1 (555) 010-9999")]
    long = "7" * 200_000 + "@" + "." * 100_000
    assert personal_data.pattern_spans(long) == []


def test_texts_without_digits_are_not_searched(monkeypatch):
    searched = []
    monkeypatch.setattr(personal_data, "labelled_words", lambda text: searched.append(text) or ([], [], []))
    texts = ["no entry", "ask a@b.example", None, "in 1999", "Arabic digits \u0661\u0662", ""]
    list(personal_data._count(iter([pa.RecordBatch.from_pydict({"text": texts})])))
    assert searched == ["", "ask a@b.example", "", "in 1999", "", ""]


def test_numbers_are_found_from_their_first_digit_on():
    rng = np.random.default_rng(4)
    texts = ["".join(rng.choice(list("0123456789.. -a"), 40)) for _ in range(3000)]
    for pattern, plain in ((personal_data.IP, r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+"),
                           (personal_data.CARD, r"(?<![0-9])[0-9](?:[ -]?[0-9])+")):
        assert all([m.span() for m in pattern.finditer(text)] == [m.span() for m in re.finditer(plain, text)]
                   for text in texts)


def test_field_finds_damaged_entries_by_their_repetition(spark):
    rows = [(i, f"write to 4111111111111111 or 10.0.0.{i % 250} in {1900 + i % 90}") for i in range(300)]
    rows.append((999, "sent from 10.0.0.777 today"))
    found = {r.doc_id: r for r in personal_data.find_personal_data(_docs(spark, rows)).collect()}
    assert found[999].n_ip == 0
    assert [(s.kind, s.start, s.end, s.by_pattern) for s in found[999].found] == [("ip", 10, 20, False)]
    assert all([s.kind for s in found[i].found] == ["ip", "card"] for i in range(300))


def test_rare_shapes_keep_their_evidence(spark):
    # Made-up numbers; the last two rows hold a damaged address in a shape that is rare here.
    rows = [(i, f"write to 4111111111111111 or 10.0.0.{i % 250} in {1900 + i % 90}") for i in range(300)]
    rows += [(999, "sent from 10.0.0.777 today"), (None, "sent from 10.0.0.777 today"), (1000, None)]
    whole, split = ({(r.doc_id, str(r.found)) for r in
                     personal_data.find_personal_data(_docs(spark, rows), most_shapes=most).collect()}
                    for most in (20_000, 1))
    assert whole == split and len(whole) == len(rows)
    assert any(i == 999 and "by_pattern=False" in found for i, found in split)


def test_secrets_are_found_by_their_names_and_repetitions(spark):
    # Made-up credentials, as a tenth of the rows; other codes of this form are harmless.
    codes = [f"{i * 7919 % 997:03d}a{i % 10}b{i % 7}c{i:04d}d" for i in range(200)]
    rows = [(i, f'set token = "{code}", then wait') for i, code in enumerate(codes[:100])]
    rows += [(i, f"build {code} is done") for i, code in enumerate(codes[100:], 100)]
    rows += [(999, f"password={codes[0]}!"), (1000, "token = 12 in step 3")]
    found = {r.doc_id: r for r in personal_data.find_personal_data(_docs(spark, rows)).collect()}
    texts = dict(rows)
    taken = {i: [(s.kind, texts[i][s.start:s.end], s.by_pattern) for s in r.found] for i, r in found.items()}
    assert all(taken[i] == [("secret", codes[i], False)] for i in range(100))
    assert taken[999] == [("secret", codes[0], False)]
    assert not any(taken[i] for i in [*range(100, 200), 1000])


def test_personal_data_in_a_long_text_takes_time_in_proportion():
    field = personal_data.Field([("shape <2>.<1>.<1>.<1>", 0, 2, 100), ("shape <1>", 0, 0, 900)])
    took = []
    for copies in (2_000, 16_000):
        # Made-up addresses.
        text = "ask a@b.example or 10.0.0.7 at 9 x " * copies
        start = time.process_time()
        spans, words, _ = personal_data.labelled_words(text)
        personal_data.field_spans(text, field, spans, words)
        took.append(time.process_time() - start)
        assert len(spans) == 2 * copies
    assert took[1] < 24 * took[0]


def test_messages_pass_over_long_distances():
    links = [("link 1", a, b, 100 if a == b else 1) for a in range(5) for b in range(5)]
    field = personal_data.Field([*links, ("shape sure", 0, 3, 100), ("shape open", 0, 3, 6), ("shape open", 0, 0, 8),
                                 ("shape x", 0, 0, 100)])
    alone = field.beliefs(["open"], [])
    linked = field.beliefs(["open", "sure"], [(0, 1, 1)])
    assert alone[0].argmax() == 0 and linked[0].argmax() == 3


def test_texts_labelled_together_do_not_touch_each_other():
    links = [("link 1", a, b, 100 if a == b else 1) for a in range(5) for b in range(5)]
    field = personal_data.Field([*links, ("shape <4>", 0, 3, 100), ("shape <4>a", 0, 0, 8), ("shape <4>a", 0, 3, 6)])
    # Made-up numbers; the same ones come in several texts.
    texts = ["1234 and then 1234x", "", "1234x", "no entry", "1234x, later 1234x or 77"]
    words = [personal_data.clue_words(text) for text in texts]
    together = field.text_beliefs(texts, words)
    assert [len(found) for found in together] == [2, 0, 1, 0, 3]
    assert all(np.array_equal(found, field.text_beliefs([text], [clues])[0])
               for text, clues, found in zip(texts, words, together))
    assert together[0][1].argmax() == 3 and together[2][0].argmax() == 0
    assert field.text_beliefs([], []) == []


def test_wavelet_matrix_answers_like_the_list():
    rng = np.random.default_rng(2)
    for n in (0, 1, 700, 9000):
        ids = rng.integers(0, 60_000, n).astype(np.uint16)
        ids[rng.random(n) < 0.3] = 17
        planes, zeros = token_store.WaveletMatrix.build(ids)
        matrix = token_store.WaveletMatrix(n, planes, zeros)
        assert (matrix.ids() == ids).all()
        assert matrix.count(17) == (ids == 17).sum() and matrix.count(60_001) == 0
        for place in rng.integers(0, n, 20) if n else []:
            assert matrix.access(int(place)) == ids[place]
            assert matrix.count(17, 0, int(place)) == (ids[:place] == 17).sum()
        for number, place in enumerate(np.flatnonzero(ids == 17)[:50]):
            assert matrix.locate(17, number) == place


def test_token_store_round_trip(spark, scratch):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    rows = [(9, "Two  blanks\n\nand don't, 12½ cafés."), (1, None), (4, "<|endoftext|> \x01 a"), (5, "b  <|endoftext|>\n\nc"),
            (6, "d<|endoftext|>."), (3, " lead\ntail "),
            *((i, f"word{i} again, again") for i in range(20, 90))]
    path = f"{scratch}/tokens"
    token_store.write_token_store(_docs(spark, rows), path, file, shard_bytes=300)
    start, read = 0, token_store.read_token_store(spark, path).orderBy("doc_id").collect()
    for row, (doc_id, text) in zip(read, sorted(rows, key=lambda r: r[0]), strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_quality_on_held_out_labels(spark, sf_medium):
    docs = spark.read.parquet(f"{sf_medium}/documents.parquet")
    labels = spark.read.parquet(f"{sf_medium}/labels.parquet")
    scored = quality.score_quality(docs, labels.filter("doc_id % 2 = 0"))
    held_out = scored.join(labels.filter("doc_id % 2 = 1"), "doc_id")
    assert scored.count() == docs.count()
    assert held_out.filter("kept = (quality = 1)").count() > 0.95 * held_out.count()


def test_rows_without_an_id_are_kept_or_dropped_by_their_own_text(spark):
    good, bad = "plain words in a line of text " * 5, "$$$ ### %%% &&& *** " * 5
    rows = [(i, bad if i < 40 else good, "s", "x") for i in range(80)]
    rows += [(None, bad, "s", "x"), (None, good, "s", "x"), (7, good, "s", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, int(i >= 40)) for i in range(80) if i != 7], "doc_id long, quality int")
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or -1, r.text) for r in kept.collect()) == sorted(
        (i or -1, text) for i, text, *_ in rows if text == good)


def test_sparse_sites_lean_on_the_corpus(spark):
    good, bad = "plain words in a line of text ", "$$$ ### %%% &&& *** "
    rows = ([(i, bad * 5, "bad", "x") for i in range(80)] + [(100 + i, good * 5, "good", "x") for i in range(80)]
            + [(500, bad * 5, "new", None), (501, None, None, "x")])
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, int(i >= 100)) for i in [*range(40), *range(100, 140)]],
                                   "doc_id long, quality int")
    prior = {r.site: r.prior for r in quality.score_quality(docs, labels).collect()}
    assert prior["bad"] < prior["new"] < prior["good"]
    nothing = quality.score_quality(docs, labels.limit(0))
    assert nothing.filter("kept").count() == docs.count()
    assert quality.score_quality(docs.limit(0), labels).count() == 0
