"""Katz backoff: score texts with an n-gram model learnt from the corpus itself.

Counts are discounted by Good-Turing and the probability set free goes to the
words not seen after a context, in proportion to the next shorter context.
The backoff weights are computed from the discounted counts, so the
probabilities after any context add up to 1.

The documents are cut into chunks of bounded size, stored as word numbers.
A chunk asks for each of its distinct n-grams once, however often it holds
them: partial values are added up over all chunks in tables partitioned by
n-gram, and the totals go back to the chunks that asked.  So a very common
word costs one row per chunk, and no task holds more than a chunk or a part
of the n-grams.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.llm.common import split_words, text_slices, word_hashes
from skein.session import ensure_checkpoint_dir

ORDER = 2
# Counts above this are taken as they are.
MOST_DISCOUNTED = 5
# Most bytes of text in a chunk, unless a single text has more, and about how
# many n-grams of all chunks one part of a table holds.
CHUNK_BYTES = 8 << 20
PART_GRAMS = 2_000_000
# Every text begins after START and ends with END, which is a token itself.
# No word equals them, for they are hashes of white space.
START, END = word_hashes(pa.array([" ", "\n"]))
# The lowest bits of an n-gram's key hold its length, those of START all ones.
LENGTH_BITS = 4
LENGTH_MASK = np.uint64((1 << LENGTH_BITS) - 1)

CHUNKS = ("chunk long, doc_ids array<long>, held_out array<boolean>, tokens long, words binary, codes binary")
ASKED = "part long, chunk long, keys binary, values binary"
TOTALS = "part long, chunk long, totals binary, counted array<double>"
SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
          "score double")


def _pack(values: np.ndarray) -> bytes:
    """Compressed bytes of an array, bytes of equal weight side by side."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(planes).tobytes())


def _unpack(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).reshape(-1).view(kind)


def _join(history: np.ndarray, word: np.ndarray) -> np.ndarray:
    """A 64-bit key of each history followed by a word."""
    mixed = history * np.uint64(0x9E3779B97F4A7C15) ^ (word + (history >> np.uint64(29)))
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def _cut_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the distinct words of each chunk and write its texts as these numbers."""
    for batch in batches:
        for docs in text_slices(batch, most_bytes=CHUNK_BYTES):
            codes, bounds, words = split_words(pc.ascii_lower(docs["text"]))
            marks = 2 * np.arange(docs.num_rows)
            line = np.full(len(codes) + 2 * docs.num_rows, -1, np.int32)
            line[bounds[:-1] + marks], line[bounds[1:] + marks + 1] = len(words), len(words) + 1
            line[line < 0] = codes
            yield pa.RecordBatch.from_pylist([{
                "chunk": uuid.uuid4().int >> 65, "doc_ids": docs["doc_id"].to_pylist(),
                "held_out": docs["held_out"].to_pylist(), "tokens": len(line),
                "words": _pack(np.append(word_hashes(words), [START, END])), "codes": _pack(line)}],
                schema=pa.schema([("chunk", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                                  ("held_out", pa.list_(pa.bool_())), ("tokens", pa.int64()),
                                  ("words", pa.binary()), ("codes", pa.binary())]))


@dataclass
class Model:
    """What a chunk needs to know of the whole corpus besides its own n-grams."""

    order: int
    tokens: float
    words: float
    # Share of its count that an n-gram keeps, by length and count.
    kept: list[np.ndarray]
    unigram_total: float
    unknown: float

    def discounted(self, length: int, count: np.ndarray) -> np.ndarray:
        shares = self.kept[length - 1]
        return count * shares[np.minimum(count, len(shares) - 1).astype(np.int64)]


def kept_shares(frequency: np.ndarray, most: int = MOST_DISCOUNTED) -> np.ndarray:
    """Share of a count of 0, 1, ... that stays after Good-Turing discounting; 1 beyond ``most``.

    ``frequency`` holds how many n-grams occur once, twice, ... up to ``most``
    + 1 times.  Where these numbers are too few or too uneven for the
    estimate, half an occurrence is taken off each count instead.
    """
    r = np.arange(1, most + 1)
    with np.errstate(all="ignore"):
        large = (most + 1) * frequency[most] / frequency[0]
        shares = ((r + 1) * frequency[1:most + 1] / (r * frequency[:most]) - large) / (1 - large)
    if not (np.isfinite(shares).all() and (shares > 0).all() and (shares < 1).all()):
        shares = 1 - 0.5 / r
    return np.concatenate([[0.0], shares, [1.0]])


def fit_model(order: int, counted: np.ndarray) -> Model:
    """The model's constants from ``counted``: per length, tokens, distinct n-grams, and how many occur 1, 2, ... times."""
    kept = [kept_shares(row[2:]) for row in counted]
    tokens, words = counted[0, :2]
    model = Model(order, tokens, words, kept, 1.0, 1.0)
    few = np.arange(1, MOST_DISCOUNTED + 1)
    freed = float((counted[0, 2:2 + MOST_DISCOUNTED] * (few - model.discounted(1, few))).sum())
    # One word stands for all unknown ones; it takes what discounting frees, or one more occurrence.
    model.unigram_total = tokens if freed > 0 else tokens + 1
    model.unknown = (freed or 1.0) / model.unigram_total
    return model


class Chunk:
    """The n-grams of a chunk: ``keys`` are its distinct ones, ``index[n - 1]`` each token's n-gram in them."""

    def __init__(self, row: dict, order: int):
        words, codes = _unpack(row["words"], np.uint64), _unpack(row["codes"], np.int32)
        self.row, self.order = row, order
        self.first = np.flatnonzero(codes == len(words) - 2)
        self.sizes = np.diff(np.append(self.first, len(codes)))
        self.place = (np.arange(len(codes)) - np.repeat(self.first, self.sizes)).astype(np.int32)
        held = np.array([h is None or h for h in row["held_out"]], bool)
        self.trains = np.repeat(~held, self.sizes)
        word = words[codes]
        gram, keys = word, []
        for length in range(1, order + 1):
            if length > 1:
                gram = np.concatenate([word[:1], _join(gram[:-1], word[1:])])
            # Before a text's first words there is no longer n-gram; START stands in.
            key = np.where(self.place >= length - 1, gram & ~LENGTH_MASK | np.uint64(length), START | LENGTH_MASK)
            keys.append(np.where(self.place == 0, START | LENGTH_MASK, key))
        self.keys, index = np.unique(np.concatenate(keys), return_inverse=True)
        self.index = index.astype(np.int32).reshape(order, -1)

    def history(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Which tokens have a context of ``length`` words, and the places of these contexts in ``keys``."""
        tokens = np.flatnonzero(self.place >= length)
        return tokens, self.index[length - 1][tokens - 1]

    def counts(self) -> np.ndarray:
        """How often the texts that train hold each of ``keys``."""
        counts = np.zeros(len(self.keys))
        for length in range(1, self.order + 1):
            usable = self.trains & (self.place >= length - 1)
            counts += np.bincount(self.index[length - 1][usable], minlength=len(counts))
        return counts

    def probabilities(self, model: Model, counts: np.ndarray, sums: list[np.ndarray], order: int) -> np.ndarray:
        """Probability of every token after up to ``order`` - 1 words, shorter contexts first."""
        count = counts[self.index[0]]
        found = np.where(count > 0, model.discounted(1, count) / model.unigram_total, model.unknown)
        for length in range(1, order):
            tokens, contexts = self.history(length)
            seen, total = counts[self.index[length][tokens]], counts[contexts]
            kept, shorter = sums[length - 1][:, contexts]
            # A context whose counts all stay whole gets one more occurrence, to leave something for other words.
            whole = np.where(kept >= total * (1 - 1e-12), total + 1, total)
            weight = np.where(total > 0, (1 - kept / whole) / (1 - shorter), 1.0)
            found[tokens] = np.where(seen > 0, model.discounted(length + 1, seen) / whole, weight * found[tokens])
        return found

    def context_sums(self, model: Model, counts: np.ndarray, sums: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """This chunk's part of two sums over the words seen after each context of the next length.

        The sums are of discounted counts and of probabilities after the
        shorter context.  An n-gram that several chunks hold is shared among
        them by its count, so it adds up to one.
        """
        length = len(sums) + 1
        tokens, contexts = self.history(length)
        asked = np.unique(contexts)
        trains = self.trains[tokens]
        tokens, contexts = tokens[trains], contexts[trains]
        count = counts[self.index[length][tokens]]
        shorter = self.probabilities(model, counts, sums, length)[tokens]
        return asked, np.array([np.bincount(contexts, part, len(self.keys))[asked]
                                for part in (model.discounted(length + 1, count) / count, shorter / count)])

    def scores(self, model: Model, counts: np.ndarray, sums: list[np.ndarray]) -> pa.Table:
        count = counts[self.index[0]]
        token = self.place > 0
        base = np.log10((count + 0.1) / (model.tokens + 0.1 * (model.words + 1)))
        own = np.log10(self.probabilities(model, counts, sums, self.order))
        columns = [np.add.reduceat(np.where(token, value, 0), self.first) for value in (count > 0, base, own)]
        docs = len(self.first)
        return pa.table([pa.array(self.row["doc_ids"], pa.int64()), pa.array(self.row["held_out"], pa.bool_()),
                         pa.array(self.sizes - 1), pa.array(columns[0].astype(np.int64)),
                         pa.array(np.full(docs, model.tokens, np.int64)), pa.array(columns[1]), pa.array(columns[2])],
                        ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])


def _questions(chunk: int, keys: np.ndarray, values: np.ndarray, bits: int) -> pa.Table:
    """One row for each part of the tables that holds some of the sorted ``keys``."""
    parts = keys >> np.uint64(64 - bits) if bits else np.zeros(len(keys), np.uint64)
    starts = np.flatnonzero(np.diff(parts, prepend=parts[:1] + np.uint64(1)))
    rows = [{"part": int(parts[a]), "chunk": chunk, "keys": _pack(np.diff(keys[a:b], prepend=np.uint64(0))),
             "values": _pack(values[..., a:b].reshape(-1))} for a, b in zip(starts, [*starts[1:], len(keys)])]
    return pa.Table.from_pylist(rows, schema=pa.schema([
        ("part", pa.int64()), ("chunk", pa.int64()), ("keys", pa.binary()), ("values", pa.binary())]))


def _add_up(order: int):
    """Function that adds the values of equal n-grams over all chunks and answers each chunk."""
    def run(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(_unpack(k, np.uint64)) for k in table["keys"].to_pylist()]
        values = [_unpack(v, np.float64).reshape(-1, len(k)) for v, k in zip(table["values"].to_pylist(), keys)]
        ends = np.cumsum([len(k) for k in keys])
        merged, place = np.unique(np.concatenate(keys), return_inverse=True)
        sums = np.array([np.bincount(place, row) for row in np.concatenate(values, axis=1)])
        counted = []
        for length in range(1, order + 1):
            count = sums[0][(merged & LENGTH_MASK == length) & (sums[0] > 0)]
            often = np.bincount(np.minimum(count, MOST_DISCOUNTED + 2).astype(np.int64), minlength=MOST_DISCOUNTED + 3)
            counted.extend([count.sum(), len(count), *often[1:MOST_DISCOUNTED + 2]])
        rows = [{"part": part, "chunk": chunk, "totals": _pack(sums[:, place[end - len(k):end]].reshape(-1)),
                 "counted": None if i else counted}
                for i, (part, chunk, k, end) in enumerate(zip(table["part"].to_pylist(), table["chunk"].to_pylist(),
                                                             keys, ends))]
        return pa.Table.from_pylist(rows, schema=pa.schema([
            ("part", pa.int64()), ("chunk", pa.int64()), ("totals", pa.binary()),
            ("counted", pa.list_(pa.float64()))]))

    return run


def _known(chunk: Chunk, answers: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    """Counts of the chunk's n-grams in the corpus, and the sums for its contexts by length."""
    rounds: dict[int, list[np.ndarray]] = {}
    for row in answers.sort_by([("round", "ascending"), ("part", "ascending")]).to_pylist():
        width = 2 if row["round"] else 1
        rounds.setdefault(row["round"], []).append(_unpack(row["totals"], np.float64).reshape(width, -1))
    joined = [np.concatenate(rounds[number], axis=1) for number in sorted(rounds)]
    sums = []
    for length, found in enumerate(joined[1:], 1):
        whole = np.zeros((2, len(chunk.keys)))
        whole[:, np.unique(chunk.history(length)[1])] = found
        sums.append(whole)
    return joined[0][0], sums


def score_texts(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Score ``docs`` (doc_id, text, held_out) with a model of the texts that are not held out.

    Words are cut at ASCII white space and A-Z lower-cased; each text ends
    with one more token.  Returns doc_id, held_out, ``n_tokens``, ``n_known``
    (tokens that occur in the training texts), ``train_tokens`` (their
    number), ``base_score`` (log10 probability by single words, each with 0.1
    added to its count) and ``score`` (log10 probability by the backoff model
    of ``order`` words).  All unknown words count as one word.  Null texts are
    empty; a null ``held_out`` keeps a text out of training; repeated rows
    count each time.  Without training texts every token is unknown.

    N-grams are told apart by 60 bits of a hash.
    """
    spark = docs.sparkSession
    folder = f"{ensure_checkpoint_dir(spark)}/backoff-{uuid.uuid4().hex}"
    docs.select("doc_id", "text", "held_out").mapInArrow(_cut_chunks, CHUNKS).write.parquet(f"{folder}/chunks")
    chunks = spark.read.schema(CHUNKS).parquet(f"{folder}/chunks")
    grams = (chunks.agg(F.sum("tokens")).first()[0] or 0) * order
    bits = max(0, int(np.ceil(np.log2(max(1, grams / PART_GRAMS)))))

    def store_totals(asked: DataFrame, number: int) -> DataFrame:
        path = f"{folder}/totals/round={number}"
        asked.groupBy("part").applyInArrow(_add_up(order), TOTALS).write.parquet(path)
        return spark.read.schema(TOTALS).parquet(path)

    def ask_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                chunk = Chunk(row, order)
                yield from _questions(row["chunk"], chunk.keys, chunk.counts(), bits).to_batches()

    counts = store_totals(chunks.mapInArrow(ask_counts, ASKED), 0)
    width = MOST_DISCOUNTED + 3
    counted = counts.agg(*[F.sum(F.get("counted", F.lit(i))) for i in range(order * width)]).first()
    model = fit_model(order, np.array([c or 0 for c in counted], float).reshape(order, width))
    answers = counts.select("part", "chunk", "totals", F.lit(0).alias("round"))

    def with_answers(run: Callable[[Chunk, np.ndarray, list[np.ndarray]], pa.Table], schema: str) -> DataFrame:
        def each(chunk: pa.Table, answers: pa.Table) -> pa.Table:
            found = Chunk(chunk.to_pylist()[0], order)
            return run(found, *_known(found, answers))

        return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(each, schema)

    def ask_sums(chunk: Chunk, counts: np.ndarray, sums: list[np.ndarray]) -> pa.Table:
        asked, values = chunk.context_sums(model, counts, sums)
        return _questions(chunk.row["chunk"], chunk.keys[asked], values, bits)

    for length in range(1, order):
        found = store_totals(with_answers(ask_sums, ASKED), length)
        answers = answers.unionByName(found.select("part", "chunk", "totals", F.lit(length).alias("round")))
    return with_answers(lambda chunk, counts, sums: chunk.scores(model, counts, sums), SCORES)
