"""Store a corpus as token ids in one wavelet matrix per shard.

A wavelet matrix keeps the ids of a shard as bit-planes, highest bit first;
after each plane the ids are parted stably into those with a 0 and those with
a 1.  With ones counted per block, any token can be read, counted or located
without unpacking the shard.  Each shard is one compressed Parquet file with
one row, so any store that Spark can write to will do.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skein.llm.common import text_slices
from skein.session import ensure_checkpoint_dir

END_ID = 0
LEVELS = 16
BLOCK_BYTES = 64
SHARD_BYTES = 16 << 20
CACHED_PIECES = 700_000

# Byte-level pieces never join text across a single blank or line break, nor a
# word of Latin letters with the mark that ends it, so a text may be cut there
# and its pieces encoded apart.
BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LATIN = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff"
PIECE = re.compile(f" ?[{LATIN}]+(?=[.,!?;:])| ?[^{BLANK}]+|[{BLANK}]+(?![^{BLANK}])|[{BLANK}]+")
ONE_WORD = re.compile(f" ?[{LATIN}]+").fullmatch
MARK = "\x01"
UNEVEN = r"[\s\x0b\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]{2}|\x01"

# Byte-level vocabularies write printable bytes as themselves and number the others from 256 on.
HIDDEN = [*range(33), *range(127, 161), 173]
BYTE_CHARS = {byte: 256 + i for i, byte in enumerate(HIDDEN)}


class WaveletMatrix:
    """Token ids below 65,536 as bit-planes with counts of ones."""

    def __init__(self, n: int, planes: list[bytes], zeros: list[int]):
        self.n, self.planes, self.zeros = n, [np.frombuffer(p, np.uint8) for p in planes], zeros
        self.ones = []
        for plane in self.planes:
            counts = np.bitwise_count(plane).astype(np.int64)
            per_block = np.add.reduceat(counts, np.arange(0, len(counts), BLOCK_BYTES)) if n else counts
            self.ones.append(np.concatenate([[0], np.cumsum(per_block)]))

    @staticmethod
    def build(ids: np.ndarray) -> tuple[list[bytes], list[int]]:
        """Bit-planes of ``ids``, and the number of zeros in each."""
        planes, zeros = [], []
        for level in reversed(range(LEVELS)):
            ones = (ids >> level & 1).astype(bool)
            planes.append(np.packbits(ones).tobytes())
            zeros.append(int(len(ids) - np.count_nonzero(ones)))
            ids = np.concatenate([ids[~ones], ids[ones]])
        return planes, zeros

    def rank(self, level: int, place: int) -> int:
        """Ones in plane ``level`` before ``place``."""
        block = place // (8 * BLOCK_BYTES)
        start = block * BLOCK_BYTES
        bits = np.unpackbits(self.planes[level][start:start + BLOCK_BYTES], count=place - 8 * start)
        return int(self.ones[level][block]) + int(bits.sum())

    def _down(self, level: int, bit: int, place: int) -> int:
        ones = self.rank(level, place)
        return self.zeros[level] + ones if bit else place - ones

    def access(self, place: int) -> int:
        """The id at ``place``."""
        token = 0
        for level in range(LEVELS):
            bit = int(self.planes[level][place // 8] >> (7 - place % 8) & 1)
            token, place = token << 1 | bit, self._down(level, bit, place)
        return token

    def _range(self, token: int, start: int, stop: int) -> tuple[int, int]:
        for level in range(LEVELS):
            bit = token >> (LEVELS - 1 - level) & 1
            start, stop = self._down(level, bit, start), self._down(level, bit, stop)
        return start, stop

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """How often ``token`` stands from ``start`` up to ``stop``."""
        first, last = self._range(token, start, self.n if stop is None else stop)
        return last - first

    def _select(self, level: int, bit: int, number: int) -> int:
        """Place of the bit numbered ``number`` (from 0) among those equal to ``bit``."""
        blocks = np.arange(len(self.ones[level])) * 8 * BLOCK_BYTES
        seen = self.ones[level] if bit else np.minimum(blocks, self.n) - self.ones[level]
        block = int(np.searchsorted(seen, number, side="right")) - 1
        start = block * BLOCK_BYTES
        bits = np.unpackbits(self.planes[level][start:start + BLOCK_BYTES])
        return 8 * start + int(np.flatnonzero(bits == bit)[number - int(seen[block])])

    def locate(self, token: int, number: int) -> int:
        """Place of occurrence ``number`` (from 0) of ``token``."""
        place = self._range(token, 0, 0)[0] + number
        for level in reversed(range(LEVELS)):
            bit = token >> (LEVELS - 1 - level) & 1
            place = self._select(level, bit, place - (self.zeros[level] if bit else 0))
        return place

    def ids(self) -> np.ndarray:
        """All ids in order, by undoing the partings from the last plane up."""
        ids = np.zeros(self.n, np.uint16)
        for level in reversed(range(LEVELS)):
            ones = np.unpackbits(self.planes[level], count=self.n).astype(bool)
            whole = np.empty_like(ids)
            whole[~ones] = ids[:self.zeros[level]]
            whole[ones] = ids[self.zeros[level]:] | (1 << (LEVELS - 1 - level))
            ids = whole
        return ids


class PieceEncoder:
    """Encodes texts, keeping the ids of pieces already seen."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.added = "|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values())
        self.known: dict[str, bytes] = {}

    def encode(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece as little-endian 16-bit integers.

        A piece that is one word goes straight to the tokenizer's model.
        """
        new, fresh, tokenize = [], {}, self.model.tokenize
        for piece in dict.fromkeys(pieces):
            if piece in self.known:
                continue
            if ONE_WORD(piece):
                coded = tokenize(piece.encode().decode("latin-1").translate(BYTE_CHARS))
                fresh[piece] = array("H", [token.id for token in coded]).tobytes()
            else:
                new.append(piece)
        for start in range(0, len(new), 10_000):
            part = new[start:start + 10_000]
            for piece, coded in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                fresh[piece] = array("H", coded.ids).tobytes()
        if len(self.known) < CACHED_PIECES:
            self.known |= fresh
        return [self.known.get(piece) or fresh.get(piece, b"") for piece in pieces]

    def encode_documents(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by ``END_ID``, and how many each text has.

        Texts are cut at blanks, at line breaks and after words, and every
        distinct piece is encoded once; ``MARK`` begins a piece that no blank
        comes before.  Texts with white space in a row, which can be one
        token, are cut by ``PIECE`` instead.  Texts that spell out one of the
        vocabulary's added tokens, such as an end mark, are encoded uncut.
        """
        pattern = f"{UNEVEN}|{self.added}" if self.added else UNEVEN
        whole = np.flatnonzero(pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False))
        holds_added = re.compile(self.added).search if self.added else lambda text: None
        cut = pc.replace_substring_regex(texts, f"([{LATIN}])([.,!?;:])", rf"\1 {MARK}\2")
        cut = pc.binary_join_element_wise(MARK, pc.replace_substring(cut, "\n", f" \n {MARK}"), "")
        if len(whole):
            uneven = np.zeros(len(texts), bool)
            uneven[whole] = True
            cut = pc.if_else(pa.array(uneven), MARK, cut)
        lists = pc.split_pattern(cut, " ")
        words = pc.list_flatten(lists).dictionary_encode()
        codes = words.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64))
        coded = self.encode([w[1:] if w[:1] == MARK else w if w == "\n" else " " + w
                             for w in words.dictionary.to_pylist()])
        for i in whole:
            codes[ends[i] - 1] = len(coded)
            text = texts[int(i)].as_py()
            coded.append(array("H", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
                         if holds_added(text) else b"".join(self.encode(PIECE.findall(text))))
        codes = np.insert(codes, ends, len(coded))
        coded.append(np.array([END_ID], "<u2").tobytes())

        lengths = np.array([len(c) // 2 for c in coded])
        starts, sizes = np.cumsum(lengths) - lengths, lengths[codes]
        places = np.cumsum(sizes)
        ids = np.frombuffer(b"".join(coded), "<u2")[
            np.arange(places[-1]) + np.repeat(starts[codes] - places + sizes, sizes)]
        return ids, np.diff(places[ends + np.arange(len(ends))], prepend=0)


@lru_cache(maxsize=1)
def piece_encoder(tokenizer_json: str) -> PieceEncoder:
    """The encoder of this Python worker, kept from task to task; Spark already uses all cores."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PieceEncoder(tokenizer_json)


STORE = T.StructType([
    T.StructField("shard", T.LongType()), T.StructField("n_tokens", T.LongType()),
    T.StructField("doc_ids", T.ArrayType(T.LongType())), T.StructField("lengths", T.ArrayType(T.LongType())),
    T.StructField("zeros", T.ArrayType(T.LongType())), T.StructField("planes", T.ArrayType(T.BinaryType())),
])


def write_token_store(docs: DataFrame, path: str, tokenizer_file: str,
                      shard_bytes: int = SHARD_BYTES) -> None:
    """Encode ``docs(doc_id, text)`` and write one wavelet matrix per shard to ``path``.

    Documents go to shards by ranges of ``doc_id``, about ``shard_bytes`` of
    text in each, and stand in ascending order there, each followed by
    ``END_ID``.  Null ids come first, rows with equal ids are ordered by text,
    a null text is empty, further columns are ignored.  An empty table gives
    no shard.  The tokenizer file is read where this function is called and
    sent to the tasks; its ids must be below 65,536.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = chosen.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        from pyspark.sql.pandas.types import to_arrow_schema
        encoder = piece_encoder(tokenizer.value)
        doc_ids, coded, lengths = [], [], []
        for batch in batches:
            for part in text_slices(batch):
                doc_ids += part.column("doc_id").to_pylist()
                ids, counts = encoder.encode_documents(part.column("text"))
                coded.append(ids)
                lengths += counts.tolist()
        if coded:
            ids = np.concatenate(coded)
            planes, zeros = WaveletMatrix.build(ids)
            yield pa.RecordBatch.from_pylist(
                [{"shard": TaskContext.get().partitionId(), "n_tokens": len(ids), "doc_ids": doc_ids,
                  "lengths": lengths, "zeros": zeros, "planes": planes}],
                schema=to_arrow_schema(STORE))

    (chosen.repartitionByRange(max(1, -(-size // shard_bytes)), "doc_id")
     .sortWithinPartitions("doc_id", "text")
     .mapInArrow(run, STORE).write.option("compression", "zstd").parquet(path))


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of each document in the store.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    unsigned crc32 of the document's ids as little-endian 32-bit integers.
    """
    store = spark.read.schema(STORE).parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = store.select("shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("shard_start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = WaveletMatrix(row["n_tokens"], row["planes"], row["zeros"]).ids().astype("<u4")
                ends = np.cumsum(row["lengths"])
                places = ends - row["lengths"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["shard"]] * len(ends), pa.int64()), pa.array(row["doc_ids"], pa.int64()),
                     pa.array(places), pa.array(row["lengths"], pa.int64()),
                     pa.array([zlib.crc32(ids[a:b]) for a, b in zip(places, ends)], pa.int64())],
                    names=["shard", "doc_id", "place", "n_tokens", "ids_crc32"])

    docs = store.mapInArrow(run, "shard long, doc_id long, place long, n_tokens long, ids_crc32 long")
    return (docs.join(starts, "shard")
            .select("doc_id", (F.col("shard_start") + F.col("place")).alias("start"), "n_tokens", "ids_crc32"))


def new_store_path(spark: SparkSession) -> str:
    """A folder that no other run uses, in the session's shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark)}/token-store-{uuid.uuid4().hex}"
