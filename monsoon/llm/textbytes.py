"""Whole-batch work on UTF-8 text columns inside tasks: bounded slices, word spans, word hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

#: Byte tables that are True where a byte ends a word. Bytes of 0x80 and above belong to words.
WHITESPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
PUNCTUATION = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])

_BLOCK = 1 << 20
_rng = np.random.default_rng(2024)
_BYTE_CODE = _rng.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int) -> np.ndarray:
    if base not in _powers:
        steps = np.full(_BLOCK, base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base]


def slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 1 << 20) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut batches into runs of rows with about ``max_bytes`` of text (one longer row stands alone).

    Yields each run with its texts as bytes; a null text is empty.
    """
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column))
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
        binary = pa.large_binary() if pa.types.is_large_string(texts.type) else pa.binary()
        start, held = 0, 0
        for row in range(batch.num_rows + 1):
            if row == batch.num_rows or (held and held + sizes[row] > max_bytes):
                if row > start:
                    part = texts.slice(start, row - start).cast(binary).to_pylist()
                    yield batch.slice(start, row - start), [t or b"" for t in part]
                start, held = row, 0
            if row < batch.num_rows:
                held += int(sizes[row])


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """One lower-cased byte array of all texts, a line feed after each, and where each text starts."""
    data = np.frombuffer(b"\n".join([*texts, b""]).translate(LOWER), dtype=np.uint8)
    starts = np.cumsum([0, *(len(t) + 1 for t in texts)], dtype=np.int64)
    return data, starts


def word_spans(data: np.ndarray, gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word, where ``gaps`` marks the bytes between words."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~gaps[data]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span: a polynomial over random byte codes, read off prefix sums.

    Runs block by block, so memory beside the spans does not grow with the text.
    """
    power, inverse = _power_table(_BASE), _power_table(_INVERSE)
    at_start = np.zeros(len(starts), dtype=np.uint64)
    at_end = np.zeros(len(ends), dtype=np.uint64)
    back = np.ones(len(starts), dtype=np.uint64)
    carry, scale, unscale = np.uint64(0), 1, 1
    for low in range(0, len(data), _BLOCK):
        block = data[low : low + _BLOCK]
        sums = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODE[block] * power[: len(block)], out=sums[1:])
        sums = sums * np.uint64(scale) + carry
        a, b = np.searchsorted(starts, [low, low + len(block)])
        at_start[a:b] = sums[starts[a:b] - low]
        back[a:b] = inverse[starts[a:b] - low] * np.uint64(unscale)
        a, b = np.searchsorted(ends, [low + 1, low + len(block) + 1])
        at_end[a:b] = sums[ends[a:b] - low]
        carry = sums[-1]
        scale = scale * pow(_BASE, _BLOCK, 1 << 64) % (1 << 64)
        unscale = unscale * pow(_INVERSE, _BLOCK, 1 << 64) % (1 << 64)
    return mixed((at_end - at_start) * back)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit values over all their bits."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(29))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of ``size`` consecutive words; fewer words give one shingle of them all, none gives none."""
    size = min(size, len(words))
    if not size:
        return words[:0]
    total = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words[k : len(words) - size + 1 + k]
    return mixed(total)
