"""Find short licence notices, misspelt ones included.

A notice of m characters with at most k edits, cut in k + 1 pieces, holds at
least one piece unchanged.  One pass over the text finds all pieces of all
notices; only around those does bounded-error matching run.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from skein.llm.common import text_slices

# Phrases looked for word by word, and the licence each stands for.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Notices looked for with edits.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the apache license version 2 0": "apache-2",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license version 2 0": "mpl-2",
    "redistribution and use in source and binary forms": "bsd",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
}
CHARS_PER_EDIT = 12

FOUND = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("n_base", T.LongType()),
    T.StructField("first_word", T.LongType()), T.StructField("last_word", T.LongType()),
    T.StructField("base_labels", T.StringType()), T.StructField("labels", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("notices", T.ArrayType(T.StructType([
        T.StructField("label", T.StringType()), T.StructField("first_word", T.LongType()),
        T.StructField("last_word", T.LongType()), T.StructField("edits", T.LongType())]))),
])

# Lower-cases A-Z and turns every other ASCII character that is no letter or digit into a blank.
PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


class NoticeFinder:
    """Finds notices with up to one edit per ``CHARS_PER_EDIT`` characters."""

    def __init__(self, notices: dict[str, str] = NOTICES):
        self.pieces = ahocorasick.Automaton()
        self.notices = []
        for number, (phrase, label) in enumerate(notices.items()):
            edits = max(1, len(phrase) // CHARS_PER_EDIT)
            self.notices.append((label, len(phrase), edits,
                                 regex.compile(f"(?b)(?:{regex.escape(phrase)}){{e<={edits}}}")))
            cuts = [len(phrase) * i // (edits + 1) for i in range(edits + 2)]
            for start, stop in zip(cuts, cuts[1:]):
                piece = phrase[start:stop]
                self.pieces.add_word(piece, [*self.pieces.get(piece, []), (number, start, len(piece))])
        self.pieces.make_automaton()

    def find(self, text: str) -> list[tuple[int, int, int, str]]:
        """``(edits, start, end, label)`` of each notice; of overlapping ones, that with fewest edits."""
        searched, found = {}, set()
        for last, owners in self.pieces.iter(text):
            for number, offset, length in owners:
                label, size, edits, pattern = self.notices[number]
                done = searched.get(number, 0)
                if last < done:
                    continue
                begin = max(0, last + 1 - length - offset - edits)
                match = pattern.search(text, max(begin, done), begin + size + 3 * edits)
                if match:
                    found.add((sum(match.fuzzy_counts), match.start(), match.end(), label))
                    searched[number] = match.end()
        # Those kept so far lie apart, in order, so only two of them can touch the next one.
        starts, kept = [], []
        for edits, start, end, label in sorted(found, key=lambda f: (f[0], f[1] - f[2], f)):
            place = bisect(starts, start)
            if (not place or kept[place - 1][2] <= start) and (place == len(kept) or end <= starts[place]):
                starts.insert(place, start)
                kept.insert(place, (edits, start, end, label))
        return kept


def scan_text(text: str, finder: NoticeFinder) -> dict:
    """The columns of ``FOUND`` for one text."""
    words = text.encode("utf-8", "surrogatepass").translate(PLAIN).split()
    plain = f" {b' '.join(words).decode('latin-1')} "
    blanks = np.flatnonzero(np.frombuffer(plain.encode("latin-1"), np.uint8) == 32)
    word_at = lambda place: int(np.searchsorted(blanks, place, side="right")) - 1
    places, base = [], set()
    for phrase, label in PHRASES.items():
        place = plain.find(f" {phrase} ")
        while place >= 0:
            places.append(word_at(place))
            base.add(label)
            place = plain.find(f" {phrase} ", place + 1)
    notices = finder.find(plain)
    close = [1 - edits / (end - start) for edits, start, end, _ in notices]
    return {
        "n_words": len(words), "n_base": len(places),
        "first_word": min(places, default=None), "last_word": max(places, default=None),
        "base_labels": ",".join(sorted(base)),
        "labels": ",".join(sorted(base | {label for *_, label in notices})),
        "score": 1.0 if base else max(close, default=0.0),
        "notices": [{"label": label, "first_word": max(0, word_at(start)),
                     "last_word": max(0, word_at(end - 1)), "edits": edits}
                    for edits, start, end, label in notices],
    }


def find_licenses(docs: DataFrame) -> DataFrame:
    """Licence notices in each row of ``docs(doc_id, text)``.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z
    lower-cased, numbered from 0.  ``n_base`` counts the places where a phrase
    of ``PHRASES`` stands word by word, ``first_word`` and ``last_word`` are
    the first and last of them (null if none).  ``notices`` lists what the
    search with edits found, as words from the first to the last one touched;
    ``labels`` joins both kinds.  ``score`` is 1 for an exact phrase, else the
    unedited share of the closest notice, 0 if there is none.  A null text
    counts as empty.  Repeated rows and null ids pass through, an empty table
    gives no rows, further columns are ignored.
    """
    chosen = docs.select("doc_id", "text")
    schema = T.StructType([chosen.schema["doc_id"], *FOUND.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema
        kinds, finder = to_arrow_schema(FOUND), NoticeFinder()
        for batch in batches:
            for part in text_slices(batch):
                rows = [scan_text(t, finder) for t in part.column("text").to_pylist()]
                found = pa.RecordBatch.from_pylist(rows, schema=kinds)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *found.columns],
                                                 names=["doc_id", *kinds.names])

    return chosen.mapInArrow(run, schema)
