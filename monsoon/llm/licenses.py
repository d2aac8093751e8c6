"""Find licence notices in documents, misspelt ones included."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monsoon.llm.textbytes import LOWER, PUNCTUATION, slices

#: Phrases that count wherever their words stand one after the other, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Short notices that are also found with a few letters wrong, missing or added.
NOTICES = {
    "licensed under the apache license": "apache",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "creative commons attribution": "cc-by",
    "licensed under cc by": "cc-by",
    "dedicated to the public domain": "public-domain",
    "all rights reserved": "reserved",
}
#: One error is allowed for so many characters of a notice.
CHARS_PER_ERROR = 10

_PLAIN = bytes(0x20 if gap else c for gap, c in zip(PUNCTUATION.tolist(), LOWER, strict=True))


class Span(NamedTuple):
    """A place in a text's words: its label, first and end word, and the errors in it."""

    label: str
    first_word: int
    end_word: int
    errors: int


class NoticeScanner:
    """Exact look-ups locate candidates; only around them the costly fuzzy match runs.

    A notice with at most k errors, cut in k + 1 pieces, holds at least one piece unchanged.
    """

    def __init__(self, phrases: dict[str, str], notices: dict[str, str], chars_per_error: int = CHARS_PER_ERROR):
        self.phrases = {p.encode(): label for p, label in phrases.items()}
        self.notices = []
        for notice, label in notices.items():
            errors = len(notice) // chars_per_error
            cuts = [len(notice) * i // (errors + 1) for i in range(errors + 2)]
            seeds = [(a, notice[a:b].encode()) for a, b in zip(cuts, cuts[1:], strict=False)]
            fuzzy = regex.compile(rb"(?b)(?<![^ ])(?:%b){e<=%d}(?![^ ])" % (regex.escape(notice.encode(), literal_spaces=True), errors))
            self.notices.append((len(notice), errors, seeds, fuzzy, label))

    def scan(self, text: bytes) -> tuple[int, list[Span], list[Span]]:
        """Number of words, all places of the phrases, and all places of the notices."""
        words = text.translate(_PLAIN).split()
        plain = b" ".join(words)
        return len(words), list(self._exact(plain)), list(self._fuzzy(plain))

    def _exact(self, plain: bytes) -> Iterator[Span]:
        padded = b" " + plain + b" "
        for phrase, label in self.phrases.items():
            at = padded.find(b" " + phrase + b" ")
            counted, word = 0, 0
            while at >= 0:
                word += padded.count(b" ", counted, at)
                counted = at
                yield Span(label, word, word + phrase.count(b" ") + 1, 0)
                at = padded.find(b" " + phrase + b" ", at + 1)

    def _fuzzy(self, plain: bytes) -> Iterator[Span]:
        for length, errors, seeds, fuzzy, label in self.notices:
            windows = []
            for offset, seed in seeds:
                at = plain.find(seed)
                while at >= 0:
                    windows.append((max(0, at - offset - errors - 1), at - offset + length + errors + 1))
                    at = plain.find(seed, at + 1)
            done, counted, word = 0, 0, 0
            for low, high in sorted(windows):
                if high <= done:
                    continue
                match = fuzzy.search(plain, max(low, done), min(high, len(plain)))
                if match and match.end() > done:
                    word += plain.count(b" ", counted, match.start())
                    counted = match.start()
                    yield Span(label, word, word + match.group().count(b" ") + 1, sum(match.fuzzy_counts))
                    done = match.end()


SCHEMA = (
    "n_words bigint, phrases array<struct<label:string,first_word:bigint,end_word:bigint,errors:bigint>>, "
    "notices array<struct<label:string,first_word:bigint,end_word:bigint,errors:bigint>>"
)


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_words, phrases, notices`` for every row, with every place as a span of words.

    ``phrases`` are places where a phrase's words stand consecutively, whatever stands between
    words; ``notices`` are places within the allowed number of edits of a known notice. Words are
    runs of ASCII letters and digits and of all non-ASCII characters; A-Z are lower-cased. A null
    text is empty and has no places; a repeated row is returned each time.
    """
    scanner = NoticeScanner(PHRASES if phrases is None else phrases, NOTICES if notices is None else notices)
    span = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("end_word", pa.int64()), ("errors", pa.int64())])

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches, "text"):
            counts, exact, fuzzy = zip(*map(scanner.scan, texts), strict=True)
            places = [pa.array([[s._asdict() for s in spans] for spans in column], pa.list_(span)) for column in (exact, fuzzy)]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(counts, pa.int64()), *places], names=["doc_id", "n_words", "phrases", "notices"])

    kept = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return kept.mapInArrow(scan, f"doc_id {docs.schema[doc_id].dataType.simpleString()}, {SCHEMA}")
