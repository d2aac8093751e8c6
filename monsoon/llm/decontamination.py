"""Find and remove documents that carry passages of benchmark items."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monsoon.llm.textbytes import PUNCTUATION, joined, shingle_hashes, slices, span_hashes, word_spans

WORDS_PER_SHINGLE = 5
SIMILARITY = 0.8
#: Largest number of differing bits between the fingerprints of a window and an item. Two
#: texts at the least similarity differ in about 10 of 64 bits.
RADIUS = 23
#: What turns a byte into each of those at most two bits away.
_FLIPS = [x for x in range(256) if x.bit_count() <= 2]
ITEM_BYTES = 16 << 20
#: Two bags that are SIMILARITY alike share at least this part of their mean size.
_LEAST_SHARE = 2 * SIMILARITY / (1 + SIMILARITY) - 1e-9
_FILTER_BITS = 22


def simhash(shingles: np.ndarray) -> np.ndarray:
    """Fingerprint, as eight bytes, of a bag of shingle hashes: each bit is that of most shingles."""
    bits = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1)
    return np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(shingles))


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two bags of shingles, each weighted by how often it occurs."""
    keys, index = np.unique(np.concatenate([a, b]), return_inverse=True)
    x = np.bincount(index[: len(a)], minlength=len(keys))
    y = np.bincount(index[len(a) :], minlength=len(keys))
    return float(np.minimum(x, y).sum() / max(1, np.maximum(x, y).sum()))


def _among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values occur in an ordered array, which is not empty if there are any values."""
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


class ItemIndex:
    """Benchmark items by the number of their shingles and by the bytes of their fingerprints.

    A fingerprint within ``RADIUS`` of 23 bits of another has, by the pigeonhole principle, at
    least one of its eight bytes at most two bits away, so each item is filed under every byte
    value within two bits of its own and one look-up for each byte finds all of them.
    """

    def __init__(self, items: Iterable[tuple[int, str | None]]):
        self.items: list[tuple[int, np.ndarray]] = []
        marks = []
        self.blocks: dict[tuple[int, int, int], list[int]] = defaultdict(list)
        for item_id, text in items:
            data, _ = joined([(text or "").encode()])
            shingles = shingle_hashes(span_hashes(data, *word_spans(data, PUNCTUATION)), WORDS_PER_SHINGLE)
            if not len(shingles):
                continue
            number = len(self.items)
            marks.append(simhash(shingles))
            for block, value in enumerate(marks[-1].tolist()):
                for flip in _FLIPS:
                    self.blocks[len(shingles), block, value ^ flip].append(number)
            self.items.append((item_id, shingles))
        self.marks = np.array(marks, dtype=np.uint8).reshape(-1, 8)
        self.shingles = np.unique(np.concatenate([s for _, s in self.items])) if self.items else np.zeros(0, np.uint64)
        self.maybe = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.maybe[self.shingles & np.uint64((1 << _FILTER_BITS) - 1)] = True
        self.by_width = {
            width: np.unique(np.concatenate([s for _, s in self.items if len(s) == width]))
            for width in sorted({len(s) for _, s in self.items})
        }

    def matches(self, words: np.ndarray) -> dict[int, tuple[float, int, int]]:
        """The most similar window for each item found in a document: similarity, first word, end word."""
        found: dict[int, tuple[float, int, int]] = {}
        shingles = shingle_hashes(words, WORDS_PER_SHINGLE)
        at = np.flatnonzero(self.known(shingles))
        for width, own in self.by_width.items():
            # A document shorter than the item is one window. Only shingles of items of this length help it to pass.
            size = min(width, len(shingles))
            least = _LEAST_SHARE * (size + width) / 2
            if least <= len(at):
                shared = np.zeros(len(shingles) + 1, dtype=np.int32)
                shared[at + 1] = _among(shingles[at], own)
                if least <= shared.sum():
                    self._search(shingles, np.cumsum(shared), width, size, least, min(WORDS_PER_SHINGLE, len(words)), found)
        return found

    def _search(self, shingles: np.ndarray, known: np.ndarray, width: int, size: int, least: float, length: int, found: dict) -> None:
        """Compare the windows of ``size`` shingles that share at least ``least`` with items of ``width``."""
        shared = known[size:] - known[:-size]
        for start in np.flatnonzero(shared >= least).tolist():
            window = shingles[start : start + size]
            mark = simhash(window)
            near = np.array(sorted({i for block, value in enumerate(mark.tolist()) for i in self.blocks.get((width, block, value), ())}), dtype=np.int64)
            for i in near[np.bitwise_count(self.marks[near] ^ mark).sum(axis=1) <= RADIUS].tolist():
                item_id, item = self.items[i]
                alike = weighted_similarity(window, item)
                if alike >= SIMILARITY and (item_id not in found or alike > found[item_id][0]):
                    found[item_id] = (alike, start, start + size + length - 1)

    def known(self, shingles: np.ndarray) -> np.ndarray:
        """Which shingles occur in any item."""
        known = self.maybe[shingles & np.uint64((1 << _FILTER_BITS) - 1)]
        at = np.flatnonzero(known)
        known[at] = _among(shingles[at], self.shingles)
        return known


def _searched(batches: Iterable[pa.RecordBatch], index: ItemIndex, text: str) -> Iterator[tuple[pa.RecordBatch, dict]]:
    """Each run of rows with the matches of those rows that have any."""
    for rows, texts in slices(batches, text):
        data, starts = joined(texts)
        first, end = word_spans(data, PUNCTUATION)
        words = span_hashes(data, first, end)
        bounds = np.searchsorted(first, starts)
        # A window can only pass if most of its shingles occur in items, so texts without any are done.
        hit = np.concatenate([[0], np.cumsum(index.known(shingle_hashes(words, WORDS_PER_SHINGLE)))])
        found = {}
        for row, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
            if a < b < a + WORDS_PER_SHINGLE or (a < b and hit[b - WORDS_PER_SHINGLE + 1] > hit[a]):
                if matches := index.matches(words[a:b]):
                    found[row] = matches
        yield rows, found


def _item_blocks(items: DataFrame, item_id: str, text: str) -> Iterator[ItemIndex]:
    """Indexes over all items, each made from at most about ``ITEM_BYTES`` of text."""
    total = items.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = max(1, ceil(total / ITEM_BYTES))
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64(item_id, text), F.lit(parts)) == part) if parts > 1 else items
        yield ItemIndex((r[0], r[1]) for r in chosen.select(item_id, text).distinct().toLocalIterator())


def find_leaks(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Every (document, item) pair where the document holds a passage like the item.

    Windows of an item's length slide over the whole document; one shorter than the item is
    compared as a whole. SimHash fingerprints within
    ``RADIUS`` bits are found by multi-index blocks, and a pair counts if window and item are
    at least ``SIMILARITY`` alike in five-word shingles weighted by count. Windows of which too
    few shingles occur in any item can't reach that and get no fingerprint.

    Returns ``doc_id, item_id, similarity, first_word, end_word`` for the best window. Case and
    punctuation don't matter. Null or wordless texts and items match nothing, an item of fewer
    than five words only a document of just these words; a row that repeats in ``docs`` is
    reported each time. Documents are read once for each block of items.
    """
    kept = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = f"doc_id {docs.schema[doc_id].dataType.simpleString()}, item_id bigint, similarity double, first_word bigint, end_word bigint"
    result = None
    for index in _item_blocks(items.where(F.col(item_id).isNotNull()), item_id, text):

        def search(batches, index=index):
            for rows, found in _searched(batches, index, "text"):
                at = [(row, item, *match) for row, matches in found.items() for item, match in matches.items()]
                if at:
                    row, item, alike, first, end = (list(x) for x in zip(*at, strict=True))
                    yield pa.RecordBatch.from_arrays(
                        [rows.column(0).take(pa.array(row)), pa.array(item, pa.int64()), pa.array(alike, pa.float64()), pa.array(first, pa.int64()), pa.array(end, pa.int64())],
                        names=["doc_id", "item_id", "similarity", "first_word", "end_word"],
                    )

        part = kept.mapInArrow(search, schema)
        result = part if result is None else result.unionByName(part)
    return result


def drop_leaks(docs: DataFrame, items: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """The documents without any passage like a benchmark item; their columns stay as they are.

    Judges as ``find_leaks`` does, in one pass for each block of items and without a shuffle.
    """
    for index in _item_blocks(items.where(F.col(item_id).isNotNull()), item_id, text):

        def clean(batches, index=index):
            for rows, found in _searched(batches, index, text):
                keep = np.ones(rows.num_rows, dtype=bool)
                keep[list(found)] = False
                yield rows.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
