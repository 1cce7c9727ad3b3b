"""Find personal data with patterns and a skip-chain conditional random field.

Patterns find well-formed e-mail addresses, network addresses, card and phone
numbers.  The random field labels every word with a digit or an at sign:
neighbouring words are linked, and so is each word with its next occurrence
however far away.  Loopy message passing then spreads evidence along the
links, so damaged or partial entries are found where their surroundings or
their repetitions give them away.  What it learns, it learns from the patterns'
own finds in the corpus, and from values that stand beside the name of a
credential: these teach it a fifth kind, ``secret``, that no pattern reports.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import ChainMap, Counter
from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skein.llm.common import text_slices
from skein.operators.relational import lookup_join
from skein.session import ensure_checkpoint_dir

KINDS = ("email", "ip", "card", "phone")
LABELS = ("", *KINDS, "secret")
MOST_SHAPES = 20_000
LEAST_PROBABILITY = 0.9
ROUNDS = 10

# None of these can start inside a run of digits, and none gives characters
# back, so the time stays in proportion to the text.  Each names its first
# character before it looks back, so the search skips to the next such character.
LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?<![0-9][0-9])(?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
CLUE = re.compile(r"[0-9@]\S*")
DIGITS = re.compile(r"[0-9]+")
LETTERS = re.compile(r"[^\W\d_]+")
# A credential's name and what parts it from the value.
NAMED = re.compile(r"(?i)(?:token|secret|password|passwd|credentials?|(?:api|access|private)[_-]?key)"
                   r"[\"']?[ \t]?[=:][ \t]?[\"']?")
NAME_CHARS = 24
LEAST_SECRET = 8
# A word with so many runs of letters and digits is a code, whatever their lengths.
CODE_RUNS = 6
# Linked words whose messages are computed at once.
LINK_BLOCK = 50_000
# Text whose words are labelled at once.
FIELD_BYTES = 1 << 20
EDGES = "\"'.,;:!?#$%&*|"

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Well-formed entries as ``(kind, start, end)``, by kind and then start."""
    spans, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_CHARS:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            spans.append(("email", start, done))
        else:
            done = max(done, at + 1)
        at = text.find("@", max(at + 1, done))
    spans += [("ip", *m.span()) for m in IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = "".join(DIGITS.findall(m[0]))
        if 13 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    spans += [("phone", *m.span()) for m in PHONE.finditer(text)
              if 9 <= sum(map(len, DIGITS.findall(m[0]))) <= 15]
    return spans


def clue_words(text: str) -> list[tuple[int, int]]:
    """Bounds of the words with a digit or an at sign."""
    found, done = [], 0
    for m in CLUE.finditer(text):
        start = m.start()
        while start > done and not text[start - 1].isspace():
            start -= 1
        done = m.end()
        found.append((start, done))
    return found


def value_bounds(text: str, start: int, end: int) -> tuple[int, int, bool]:
    """Bounds of a word without the marks around it, and whether a credential's name stands before it."""
    named = NAMED.search(text, max(0, start - NAME_CHARS), min(end, start + NAME_CHARS))
    named = named if named and start <= named.end() < end else None
    first = named.end() if named else start
    while first < end and text[first] in EDGES:
        first += 1
    while end > first and text[end - 1] in EDGES:
        end -= 1
    return first, end, named is not None


def shape(text: str, start: int, end: int) -> str:
    """The form of a word: runs of letters as ``a``, runs of digits by their length.

    Codes, in which letters and digits take many turns, all have one form.
    """
    start, end, named = value_bounds(text, start, end)
    if end - start > 80:
        return "long"
    word = text[start:end]
    form = LETTERS.sub("a", DIGITS.sub(lambda m: f"<{min(len(m[0]), 20)}>", word))
    if word.isalnum() and form.count("<") + form.count("a") >= CODE_RUNS:
        form = "code"
    return f"named {form}" if named and len(word) >= LEAST_SECRET else form


def labelled_words(text: str) -> tuple[list[Span], list[tuple[int, int]], list[int]]:
    """Pattern spans, clue words, and the number of the label that the patterns give each word."""
    spans, words = pattern_spans(text), clue_words(text)
    starts, labels = [w[0] for w in words], []
    for start, end in words:
        first, last, named = value_bounds(text, start, end)
        labels.append(LABELS.index("secret") if named and last - first >= LEAST_SECRET else 0)
    for kind, start, end in spans:
        i = bisect_right(starts, start) - 1
        while i < len(words) and words[i][0] < end:
            if i >= 0 and words[i][1] > start:
                labels[i] = LABELS.index(kind)
            i += 1
    return spans, words, labels


def _links(text: str, words: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """``(word, word, kind)``: 0 for neighbours parted by blanks, 1 for the next occurrence."""
    links, last = [], {}
    for i, (start, end) in enumerate(words):
        if i and start - words[i - 1][1] <= 1:
            links.append((i - 1, i, 0))
        key = "".join(DIGITS.findall(text[start:end])) or text[start:end].lower()
        if len(key) >= 4:
            if key in last and (last[key], i, 0) not in links[-1:]:
                links.append((last[key], i, 1))
            last[key] = i
    return links


def _searched(texts: pa.Array) -> list[str]:
    """The texts; those without a digit or an at sign hold no entry and come as empty ones."""
    return pc.if_else(pc.match_substring_regex(texts, "[0-9@]"), texts, "").to_pylist()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()
    for batch in batches:
        for part in text_slices(batch):
            for text in _searched(part.column("text")):
                _, words, labels = labelled_words(text)
                counts.update((f"shape {shape(text, a, b)}", 0, label) for (a, b), label in zip(words, labels))
                counts.update((f"link {kind}", labels[i], labels[j]) for i, j, kind in _links(text, words))
        if len(counts) > 100_000:
            yield _counted(counts)
            counts.clear()
    yield _counted(counts)


def _counted(counts: Counter) -> pa.RecordBatch:
    names = [k[0] for k in counts]
    return pa.RecordBatch.from_arrays(
        [pa.array(names, pa.string()), pa.array([k[1] for k in counts], pa.int32()),
         pa.array([k[2] for k in counts], pa.int32()), pa.array(list(counts.values()), pa.int64())],
        names=["what", "a", "b", "n"])


class Field:
    """Potentials of the random field, as logarithms.

    ``total`` counts the labels of all words, if ``counts`` lacks some shapes.
    """

    def __init__(self, counts: list[tuple[str, int, int, int]], total: list[int] | None = None):
        size = len(LABELS)
        shapes: dict[str, np.ndarray] = {}
        pairs = np.full((2, size, size), 0.5)
        for what, a, b, n in counts:
            kind, _, name = what.partition(" ")
            if kind == "link":
                pairs[int(name), a, b] += n
            else:
                shapes.setdefault(name, np.zeros(size))[b] += n
        total = (sum(shapes.values(), np.zeros(size)) if total is None else np.array(total)) + 0.5
        self.prior = total / total.sum()
        self.unknown = np.log(self.prior)
        self.shapes = {s: self.potential(c) for s, c in shapes.items()}
        pairs /= pairs.sum((1, 2), keepdims=True)
        self.pairs = np.log(pairs / (pairs.sum(2, keepdims=True) * pairs.sum(1, keepdims=True)))

    def potential(self, labels: np.ndarray) -> np.ndarray:
        """What a shape says about its label, from how often it had each one."""
        return np.log((labels + 2 * self.prior) / (labels.sum() + 2))

    def beliefs(self, shapes: list[str], links: list[tuple[int, int, int]],
                rare: dict[str, np.ndarray] | None = None) -> np.ndarray:
        """Label probabilities of each word, by damped sum-product message passing.

        ``rare`` has the potentials of shapes that the field does not hold.
        """
        known = ChainMap(self.shapes, rare or {})
        own = np.reshape([known.get(s, self.unknown) for s in shapes], (-1, len(self.unknown)))
        if links:
            a, b, kind = np.array(links).T
            source, target = np.concatenate([a, b]), np.concatenate([b, a])
            table = np.concatenate([self.pairs, self.pairs.transpose(0, 2, 1)])
            used = np.concatenate([kind, kind + len(self.pairs)])
            back = np.roll(np.arange(len(source)), len(a))
            messages = np.zeros((len(source), own.shape[1]))
            for _ in range(ROUNDS):
                gathered = own.copy()
                np.add.at(gathered, target, messages)
                sent = np.concatenate([
                    np.logaddexp.reduce((gathered[source[part]] - messages[back[part]])[:, :, None] + table[used[part]],
                                        axis=1)
                    for part in (slice(at, at + LINK_BLOCK) for at in range(0, len(source), LINK_BLOCK))])
                messages = (messages + sent - sent.max(1, keepdims=True)) / 2
            np.add.at(own, target, messages)
        own = np.exp(own - own.max(1, keepdims=True))
        return own / own.sum(1, keepdims=True)

    def text_beliefs(self, texts: list[str], words: list[list[tuple[int, int]]],
                     rare: dict[str, np.ndarray] | None = None) -> list[np.ndarray]:
        """Label probabilities of the clue words of each text, computed for all texts at once."""
        ends = list(accumulate(map(len, words), initial=0))
        shapes = [shape(text, a, b) for text, found in zip(texts, words) for a, b in found]
        links = [(first + i, first + j, kind) for text, found, first in zip(texts, words, ends)
                 for i, j, kind in _links(text, found)]
        beliefs = self.beliefs(shapes, links, rare)
        return [beliefs[first:last] for first, last in pairwise(ends)]


def field_spans(text: str, field: Field, spans: list[Span], words: list[tuple[int, int]],
                beliefs: np.ndarray | None = None) -> list[Span]:
    """Entries that only the random field finds; neighbouring words of one kind are one entry.

    ``beliefs`` are the words' label probabilities, if they are known.
    """
    if not words:
        return []
    if beliefs is None:
        beliefs = field.text_beliefs([text], [words])[0]
    taken = sorted((a, b) for _, a, b in spans)
    starts = [a for a, _ in taken]
    ends = np.maximum.accumulate([b for _, b in taken]) if taken else []
    found: list[Span] = []
    for (start, end), label, sure in zip(words, beliefs.argmax(1), beliefs.max(1)):
        before = bisect_left(starts, end) if label else 0
        if not label or sure < LEAST_PROBABILITY or before and ends[before - 1] > start:
            continue
        start, end, _ = value_bounds(text, start, end)
        if start == end:
            continue
        if found and found[-1][0] == LABELS[label] and start - found[-1][2] <= 1:
            start = found.pop()[1]
        found.append((LABELS[label], start, end))
    return found


FOUND = T.StructType([*[T.StructField(f"n_{kind}", T.LongType()) for kind in KINDS],
                      T.StructField("found", T.ArrayType(T.StructType([
                          T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                          T.StructField("end", T.LongType()), T.StructField("by_pattern", T.BooleanType())])))])


def _with_rare_shapes(docs: DataFrame, shapes: DataFrame, field: Field) -> DataFrame:
    """Add ``rare``: the label counts of each text's word shapes that ``field`` does not hold.

    Frequent shapes are in the field, so no shape joined here has many rows.
    Texts with equal hashes share one list, which then covers all of them.
    """
    known = frozenset(field.shapes)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                pairs = [(key, f"shape {name}")
                         for key, text in zip(part.column("text_hash").to_pylist(), _searched(part.column("text")))
                         for name in {shape(text, a, b) for a, b in clue_words(text)} - known]
                yield pa.RecordBatch.from_arrays([pa.array([p[0] for p in pairs], pa.int64()),
                                                  pa.array([p[1] for p in pairs], pa.string())],
                                                 names=["text_hash", "what"])

    hashed = docs.withColumn("text_hash", F.xxhash64("text"))
    rare = (hashed.select("text_hash", "text").mapInArrow(listed, "text_hash long, what string").distinct()
            .join(shapes, "what").groupBy("text_hash")
            .agg(F.collect_list(F.struct("what", "labels")).alias("rare")).checkpoint())
    return lookup_join(hashed, rare, ["text_hash"], "left", broadcast_rows=0).select(*docs.columns, "rare")


def find_personal_data(docs: DataFrame, most_shapes: int = MOST_SHAPES) -> DataFrame:
    """Personal data in each row of ``docs(doc_id, text)``.

    Returns ``(doc_id, n_email, n_ip, n_card, n_phone, found)``: how many
    entries the patterns find, and all entries as ``(kind, start, end,
    by_pattern)`` by kind and start, in characters, the end exclusive.  Entries
    that the random field adds, secrets among them, never touch those of the patterns.  A null text
    counts as empty, repeated rows and null ids pass through, an empty table
    gives no rows, further columns are ignored.

    The field's potentials count all texts and all word shapes.  The
    ``most_shapes`` most frequent shapes go to every task; the counts of rarer
    ones are joined to the texts that have them, which alters no result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    chosen = docs.select("doc_id", "text")
    each = [F.sum(F.when(F.col("b") == label, F.col("n")).otherwise(0)) for label in range(len(LABELS))]
    counts = (chosen.select("text").mapInArrow(_count, "what string, a int, b int, n long")
              .groupBy("what", "a").agg(F.array(*each).alias("labels"), F.sum("n").alias("n")).checkpoint())
    shapes = counts.filter(F.col("what").startswith("shape "))
    links = counts.filter(F.col("what").startswith("link ")).collect()
    frequent = shapes.orderBy(F.desc("n"), "what").limit(most_shapes).collect()
    number, *total = shapes.agg(F.count(F.lit(1)), *[F.coalesce(F.sum(F.col("labels")[label]), F.lit(0))
                                                     for label in range(len(LABELS))]).first()
    field = Field([(row.what, row.a, b, n) for row in links + frequent for b, n in enumerate(row.labels)], total)
    if number > most_shapes:
        chosen = _with_rare_shapes(chosen, shapes.select("what", "labels"), field)
    schema = T.StructType([chosen.schema["doc_id"], *FOUND.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema
        kinds = to_arrow_schema(FOUND)
        for batch in batches:
            for part in text_slices(batch, most_bytes=FIELD_BYTES):
                rows = []
                texts = _searched(part.column("text"))
                joined = part.column("rare").to_pylist() if "rare" in part.schema.names else [None] * len(texts)
                rare = {c["what"].removeprefix("shape "): field.potential(np.array(c["labels"]))
                        for counted in joined for c in counted or ()}
                clues = [clue_words(text) for text in texts]
                for text, words, beliefs in zip(texts, clues, field.text_beliefs(texts, clues, rare)):
                    spans = pattern_spans(text)
                    added = field_spans(text, field, spans, words, beliefs)
                    every = sorted([(LABELS.index(s[0]), *s[1:], True) for s in spans]
                                   + [(LABELS.index(s[0]), *s[1:], False) for s in added])
                    rows.append({"found": [{"kind": LABELS[k], "start": a, "end": b, "by_pattern": p}
                                           for k, a, b, p in every],
                                 **{f"n_{kind}": sum(s[0] == kind for s in spans) for kind in KINDS}})
                found = pa.RecordBatch.from_pylist(rows, schema=kinds)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *found.columns],
                                                 names=["doc_id", *kinds.names])

    return chosen.mapInArrow(run, schema)
