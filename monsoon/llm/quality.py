"""Document quality by a small byte-level convolutional network, in numpy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monsoon.llm.labelled import labelled_sample
from monsoon.llm.textbytes import slices

WIDTH = 6
FILTERS = 16
#: Chunks of four cells of bytes; each shares its last cell with the next chunk.
CELL = 64
STEP = 3 * CELL
CHUNK = 4 * CELL
_BLOCK = 64 * STEP

PER_CLASS = 1000
MAX_FIT_BYTES = 20_000
EPOCHS = 7


class ByteNetwork:
    """One convolution over bytes, peaks over overlapping chunks, one logistic unit.

    A filter's answer at a place is the sum of its weights for the six bytes from there. Each
    chunk keeps every filter's highest answer. The highest, mean and lowest of these peaks over
    all chunks of the document go into one probability: the lowest show a stretch that lacks
    what normal text has, such as one word over and over.
    """

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.filters = rng.normal(0, 0.25, (WIDTH, 256, FILTERS)).astype(np.float32)
        self.weights = rng.normal(0, 0.05, 3 * FILTERS + 1).astype(np.float32)

    @staticmethod
    def padded(text: bytes) -> np.ndarray:
        """The text's bytes, filled up with zeros to whole chunks."""
        chunks = max(1, -(-(len(text) - CELL) // STEP))
        return np.frombuffer(text.ljust(chunks * STEP + CELL + WIDTH - 1, b"\0"), dtype=np.uint8)

    def answers(self, data: np.ndarray) -> np.ndarray:
        """Every filter's answer at every place."""
        places = len(data) - WIDTH + 1
        data = data.astype(np.intp)
        total = self.filters[0].take(data[:places], axis=0, mode="clip")
        one = np.empty_like(total)
        for k in range(1, WIDTH):
            total += self.filters[k].take(data[k : places + k], axis=0, mode="clip", out=one)
        return total

    def pooled(self, text: bytes) -> np.ndarray:
        """Highest, mean and lowest chunk peak of each filter, over the whole text."""
        data = self.padded(text)
        high = np.full(FILTERS, -np.inf, dtype=np.float32)
        low = np.full(FILTERS, np.inf, dtype=np.float32)
        total, count = np.zeros(FILTERS), 0
        for start in range(0, len(data) - CELL - WIDTH + 1, _BLOCK):
            part = self.answers(data[start : start + _BLOCK + CELL + WIDTH - 1])
            cells = part.reshape(-1, CELL, FILTERS)
            while cells.shape[1] > 1:  # by halves, as numpy takes a maximum of whole rows faster
                half = cells.shape[1] // 2
                cells = np.maximum(cells[:, :half], cells[:, half:])
            cells = cells[:, 0]
            peaks = np.maximum(np.maximum(cells[0:-1:3], cells[1::3]), np.maximum(cells[2::3], cells[3::3]))
            peaks = np.maximum(peaks, 0)
            high, low = np.maximum(high, peaks.max(axis=0)), np.minimum(low, peaks.min(axis=0))
            total, count = total + peaks.sum(axis=0), count + len(peaks)
        return np.concatenate([high, total / count, low, [1]])

    def score(self, text: bytes) -> float:
        return float(1 / (1 + np.exp(-(self.pooled(text) @ self.weights))))

    def fit(self, rows: list[tuple[bytes, int]], epochs: int, batch: int = 16, rate: float = 0.01, seed: int = 7) -> ByteNetwork:
        """Fit by Adam on whole texts; the classes weigh as much as they occur in ``rows``."""
        rng = np.random.default_rng(seed)
        state = [(np.zeros_like(p), np.zeros_like(p)) for p in (self.filters, self.weights)]
        step = 0
        for epoch in range(epochs):
            for at in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // batch)):
                step += 1
                slopes = [np.zeros_like(self.filters), np.zeros_like(self.weights)]
                for i in at.tolist():
                    self._backward(*rows[i], slopes)
                now = rate * (1 - epoch / epochs)
                for value, slope, (mean, square) in zip((self.filters, self.weights), slopes, state, strict=True):
                    slope /= len(at)
                    mean += 0.1 * (slope - mean)
                    square += 0.001 * (slope * slope - square)
                    value -= now * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        return self

    def _backward(self, text: bytes, label: int, slopes: list[np.ndarray]) -> None:
        data = self.padded(text)
        answers = self.answers(data)
        starts = np.arange(0, len(answers) - CELL, STEP)
        windows = np.lib.stride_tricks.sliding_window_view(answers, CHUNK, axis=0)[starts]
        place = windows.argmax(axis=2)
        peaks = np.maximum(np.take_along_axis(windows, place[:, :, None], axis=2)[:, :, 0], 0)
        columns = np.arange(FILTERS)
        high, low = peaks.argmax(axis=0), peaks.argmin(axis=0)
        features = np.concatenate([peaks[high, columns], peaks.mean(axis=0), peaks[low, columns], [1]])
        error = 1 / (1 + np.exp(-(features @ self.weights))) - label
        slopes[1] += error * features
        to_high, to_mean, to_low = error * self.weights[:-1].reshape(3, FILTERS)
        back = np.tile(to_mean / len(peaks), (len(peaks), 1))
        back[high, columns] += to_high
        back[low, columns] += to_low
        back[peaks <= 0] = 0
        place = place + starts[:, None]
        for k in range(WIDTH):
            np.add.at(slopes[0][k], (data[place + k], columns), back)


def fit_quality(docs: DataFrame, labels: DataFrame, target: str = "quality", per_class: int = PER_CLASS, max_bytes: int = MAX_FIT_BYTES, epochs: int = EPOCHS) -> ByteNetwork:
    """Fit on up to ``per_class`` labelled documents of each class, each of at most ``max_bytes``.

    Without labelled rows the network is returned as it starts.
    """
    rows = labelled_sample(docs, labels, target, per_class, max_bytes)
    return ByteNetwork().fit(rows, epochs) if rows else ByteNetwork()


def score_quality(docs: DataFrame, model: ByteNetwork, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with ``score``, the probability of label 1, from each whole text.

    A null text scores as an empty one. Runs in tasks that hold one chunk run at a time.
    """
    return _scored(docs, model.score, text, score)


def _scored(docs: DataFrame, judge, text: str, score: str) -> DataFrame:
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches, text):
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array([judge(t) for t in texts], pa.float64())], names=[*rows.schema.names, score])

    names = [c for c in docs.columns if c != score]
    schema = docs.select(names).schema.add(score, "double")
    return docs.select([F.col(f"`{c}`") for c in names]).mapInArrow(add, schema)


def keep_good(docs: DataFrame, model: ByteNetwork, threshold: float, text: str = "text") -> DataFrame:
    """The documents that score at least ``threshold``, with their columns as they were."""

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches, text):
            yield rows.filter(pa.array([model.score(t) >= threshold for t in texts]))

    return docs.mapInArrow(keep, docs.schema)
