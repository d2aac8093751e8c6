"""Near-duplicate documents by SimHash: all fingerprints within a small bit distance are linked."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from monsoon.llm.textbytes import LOWER, slices
from monsoon.operators.components import connected_components
from monsoon.session import checkpoint_root

SEED = 42
_TO_SPACES = bytes(0x20 if b in range(0x09, 0x0E) else c for b, c in enumerate(LOWER))
_BLOCK = 1 << 14


def fingerprint(text: bytes, words_per_shingle: int) -> int:
    """SimHash of one text as a signed 64-bit number: a bit is 1 if most shingle hashes have it."""
    text = text.translate(_TO_SPACES).strip()
    while b"  " in text:
        text = text.replace(b"  ", b" ")
    if not text:
        return 0
    gaps = np.flatnonzero(np.frombuffer(text, dtype=np.uint8) == 0x20)
    starts = np.concatenate([[0], gaps + 1])
    ends = np.append(gaps, len(text))
    size = min(words_per_shingle, len(starts))
    starts, ends = starts[: len(starts) - size + 1], ends[size - 1 :]
    ones = np.zeros(64, dtype=np.int64)
    for low in range(0, len(starts), _BLOCK):
        spans = zip(starts[low : low + _BLOCK].tolist(), ends[low : low + _BLOCK].tolist(), strict=True)
        hashes = np.frombuffer(b"".join([xxh64_digest(text[a:b], SEED) for a, b in spans]), dtype=np.uint8)
        ones += np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), signed=True)


def fingerprints(docs: DataFrame, words_per_shingle: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, fingerprint`` of every row. Null, empty and blank texts have fingerprint zero."""

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches, "text"):
            marks = pa.array([fingerprint(t, words_per_shingle) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([rows.column(0), marks], names=["doc_id", "fingerprint"])

    kept = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return kept.mapInArrow(mark, f"doc_id {docs.schema[doc_id].dataType.simpleString()}, fingerprint bigint")


def close_pairs(marks: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints of at most ``max_distance`` differing bits.

    Every fingerprint is sent to all values within half the distance, so two linked ones meet at
    a value half-way. A value is met by at most as many fingerprints as lie that near to it (65
    for distance 2), and only neighbours in sorted order are paired there: for an even distance
    all that meet are linked, so the chain joins them all. An odd distance is met by giving one
    of the two sides one bit more, with all pairs at a value compared.
    """
    near = [0]
    for _ in range(max_distance // 2):
        near = sorted({x ^ (1 << bit) for x in near for bit in range(64)} | set(near))
    flips = [x - (1 << 64) if x >= 1 << 63 else x for x in near]
    distinct = marks.where("fingerprint IS NOT NULL").select("fingerprint").distinct()
    sent = distinct.select("fingerprint", F.explode(F.array(*[F.col("fingerprint").bitwiseXOR(F.lit(x)) for x in flips])).alias("meeting"))
    if max_distance % 2 == 0:
        order = Window.partitionBy("meeting").orderBy("fingerprint")
        pairs = sent.select(F.lag("fingerprint").over(order).alias("a"), F.col("fingerprint").alias("b")).where("a IS NOT NULL")
    else:
        wider = sent.select("fingerprint", F.explode(F.array("meeting", *[F.col("meeting").bitwiseXOR(F.lit(x)) for x in _one_bit()])).alias("meeting"))
        pairs = sent.toDF("a", "meeting").join(wider.toDF("b", "meeting"), "meeting").select("a", "b").where("a != b")
    return pairs.distinct().where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)


def _one_bit() -> list[int]:
    return [1 << bit if bit < 63 else -(1 << 63) for bit in range(64)]


def near_duplicates(docs: DataFrame, words_per_shingle: int = 3, max_distance: int = 2, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits;
    ``component_id`` is the smallest id that links lead to, the document's own included. Copies
    share one fingerprint and take part once, so a large group of copies costs no more than a
    single text. Wordless texts have fingerprint zero and are linked like any other. A repeated
    row is returned each time; rows without an id get no say in the component's name.
    """
    checkpoint_root(docs.sparkSession)
    marks = fingerprints(docs, words_per_shingle, doc_id, text).checkpoint()
    linked = connected_components(close_pairs(marks, max_distance)).withColumnRenamed("node", "fingerprint")
    first = marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    group = first.join(linked, "fingerprint", "left").select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    named = group.join(group.groupBy("component").agg(F.min("first").alias("component_id")), "component")
    return marks.join(named.select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, words_per_shingle: int = 3, max_distance: int = 2, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row, that of the smallest id, left of each near-duplicate group.

    Rows are told apart by their place in ``docs``, so rows that share an id or have none lose no
    text and leave no copy; those without an id go first. ``docs`` must come in the same order each
    time it is read, as from files.
    """
    placed = docs.withColumn("_row", F.monotonically_increasing_id())
    known = F.struct(F.col(doc_id).isNull().alias("unnamed"), F.col(doc_id).alias("id"), F.col("_row").alias("row"))
    groups = near_duplicates(placed.select(known.alias("known"), F.col(text).alias("text")), words_per_shingle, max_distance, "known", "text")
    gone = groups.where("doc_id != component_id").select(F.col("doc_id.row").alias("_row"))
    return placed.join(gone, "_row", "left_anti").select(docs.columns)
