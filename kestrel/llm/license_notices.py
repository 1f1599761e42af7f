"""Find short licence notices in texts, also misspelt ones.

A notice with up to ``k`` edits keeps at least one of ``k + 1`` pieces whole
(the pigeonhole principle), so exact searches for the pieces find every
candidate; the ``regex`` library's bounded-error matching then checks each
candidate and counts its edits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.text import LOWER_ASCII, utf8

# Notices as lower-case words, each with the label it gives a text.
NOTICES = (
    ("cc by", "cc-by"),
    ("general public license", "gpl"),
    ("all rights reserved", "reserved"),
    ("cc by nc", "cc-by-nc"),
    ("cc by sa", "cc-by-sa"),
    ("creative commons attribution", "cc-by"),
    ("lesser general public license", "lgpl"),
    ("mozilla public license", "mpl"),
    ("apache license version", "apache"),
    ("permission is hereby granted free of charge", "mit"),
    ("redistribution and use in source and binary forms", "bsd"),
    ("released under the mit license", "mit"),
    ("dedicated to the public domain", "public-domain"),
)

# Characters of a notice for each edit that it may have; shorter notices must be exact.
CHARACTERS_PER_EDIT = 9

# Words are runs of digits, letters a-z and non-ASCII characters.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
_TO_WORDS = bytes(LOWER_ASCII[b] if b not in _SEPARATORS else 32 for b in range(256))

MATCHES = ("array<struct<label:string, notice:string, edits:int, first_word:bigint, "
           "begin:bigint, end:bigint>>")
_MATCH_TYPE = pa.list_(pa.struct([
    ("label", pa.string()), ("notice", pa.string()), ("edits", pa.int32()),
    ("first_word", pa.int64()), ("begin", pa.int64()), ("end", pa.int64())]))


@dataclass(frozen=True)
class Notice:
    """One notice: its words as bytes, the edits allowed and its exact seeds."""

    text: bytes
    label: str
    edits: int

    @property
    def seeds(self) -> list[tuple[int, bytes]]:
        """``edits + 1`` pieces of nearly equal length, with their offsets."""
        cuts = [len(self.text) * i // (self.edits + 1) for i in range(self.edits + 2)]
        return [(a, self.text[a:b]) for a, b in zip(cuts, cuts[1:])]

    @property
    def pattern(self):
        """Best match of the whole words with at most ``edits`` edits."""
        return regex.compile(
            rf"(?b)(?<= )(?:{regex.escape(self.text.decode())}){{e<={self.edits}}}(?= )")


def notice(text: str, label: str, characters_per_edit: int = CHARACTERS_PER_EDIT) -> Notice:
    """A notice that may have one edit for every so many characters."""
    edits = len(text) // characters_per_edit
    return Notice(text.encode(), label, edits if len(text) >= 2 * characters_per_edit else 0)


def search_words(words: bytes, wanted: Notice, seeds, pattern) -> dict[int, tuple[int, int]]:
    """Places of one notice in ``" word word "``: start -> (end, edits)."""
    found: dict[int, tuple[int, int]] = {}
    size, slack = len(wanted.text), 4 * wanted.edits  # an edit may be a 4-byte character
    for offset, seed in seeds:
        at = words.find(seed)
        while at >= 0:
            start = at - offset
            if start > 0 and words[start - 1:start + size + 1] == b" " + wanted.text + b" ":
                found[start] = (start + size, 0)
            elif wanted.edits:
                # A match that holds this seed begins and ends no further than its edits can move it.
                low = words.find(b" ", max(0, start - slack - 1), max(0, start + slack))
                high = words.rfind(b" ", max(0, start + size - slack), start + size + slack + 1)
                if 0 <= low < high and (match := pattern.search(window := words[low:high + 1].decode())):
                    begin = low + len(window[:match.start()].encode())
                    end = begin + len(match.group().encode())
                    found.setdefault(begin, (end, sum(match.fuzzy_counts)))
            at = words.find(seed, at + 1)
    return found


def notices_in(text: bytes, search) -> tuple[int, list[dict]]:
    """Number of words in a text, and its notices in order of place."""
    words = text.translate(_TO_WORDS).split()
    line = b" " + b" ".join(words) + b" "
    places = [(start, end, edits, wanted) for wanted, seeds, pattern in search
              for start, (end, edits) in search_words(line, wanted, seeds, pattern).items()]
    if not places:
        return len(words), []
    spans = [m.span() for m in WORD.finditer(text.decode())]
    out = []
    for start, end, edits, wanted in sorted(places, key=lambda p: (p[0], p[1], p[3].text)):
        first = line.count(b" ", 0, start) - 1
        last = first + line.count(b" ", start, end)
        out.append({"label": wanted.label, "notice": wanted.text.decode(), "edits": edits,
                    "first_word": first, "begin": spans[first][0], "end": spans[last][1]})
    return len(words), out


def find_notices(docs: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES,
                 key: str = "doc_id", text: str = "text",
                 characters_per_edit: int = CHARACTERS_PER_EDIT) -> DataFrame:
    """Licence notices of every text: ``key, n_words, matches``.

    A match names the notice and its label, how many edits separate it from
    the text, the place of its first word (from 0) and its character span
    ``[begin, end)`` in the text.  A null or empty text has 0 words and no
    matches; texts are read whole, whatever their length.  Repeated rows are
    searched alike, and other columns are ignored.
    """
    wanted = [notice(words, label, characters_per_edit) for words, label in notices]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = [(n, n.seeds, n.pattern) for n in wanted]
        for batch in batches:
            found = [notices_in(t, search) for t in utf8(batch.column(1)).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([n for n, _ in found], pa.int64()),
                 pa.array([m for _, m in found], _MATCH_TYPE)], ["key", "n_words", "matches"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return (rows.mapInArrow(scan, f"key {kind}, n_words bigint, matches {MATCHES}")
            .withColumnRenamed("key", key))
