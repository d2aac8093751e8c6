"""Toxicity by a subsequence-kernel support vector machine that tolerates gapped spellings."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monsoon.llm.labelled import labelled_sample
from monsoon.llm.textbytes import LOWER, slices

PER_CLASS = 2500
MAX_FIT_BYTES = 20_000
LANDMARKS = 600
#: Words of a toxic text that are taken as toxic.
WITNESSES = 2
#: Times the machine is trained, each time with the clean words that the last one scored highest.
ROUNDS = 3
#: Three characters count as a subsequence within this span; each skipped one costs a factor.
SPAN = 5
DECAY = 0.6

# 0 stands between words, 1-26 are letters, 27-36 digits, 37-63 and the rest other characters;
# _SKIP marks bytes that are ignored, so that "id-iot" reads as "idiot".
_SKIP = 255
_CODES = np.full(256, _SKIP, dtype=np.uint8)
_CODES[[0x20, *range(0x09, 0x0E)]] = 0
_CODES[97:123] = np.arange(1, 27)
_CODES[48:58] = np.arange(27, 37)
_CODES[0x80:0xC0] = 37 + np.arange(64) % 27


def symbols(text: bytes) -> np.ndarray:
    """A text as small numbers, zeros between words and at both ends.

    Punctuation inside words is left out, and single characters that stand in a row make one word.
    """
    codes = _CODES[np.frombuffer(b" " + text.translate(LOWER) + b" ", dtype=np.uint8)]
    codes = codes[codes != _SKIP]
    gap = codes == 0
    codes = codes[~(gap & np.concatenate([[False], gap[:-1]]))]
    gaps = np.flatnonzero(codes == 0)
    single = np.diff(gaps) == 2
    inner = gaps[1:-1][single[:-1] & single[1:]]
    return np.delete(codes, inner) if len(inner) else codes


def subsequences(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each shape of gaps, the triple that starts at each place and its weight, 0 if it leaves the word."""
    wide = codes.astype(np.int64)
    high, middle = wide * 4096, wide * 64
    inside = (codes != 0).astype(np.float32)
    free = inside[1:-1]
    for b in range(2, SPAN):
        n = len(codes) - b
        if n <= 0:
            return
        for a in range(1, b):
            yield high[:n] + middle[a : n + a] + wide[b:], free * np.float32(DECAY ** (b - 2))
        free = free[:-1] * inside[b:-1]


def _norms(longest: int) -> np.ndarray:
    """Length of a word's feature vector by its number of characters."""
    sizes = np.zeros(longest + 1)
    for b in (b for b in range(2, SPAN) for _ in range(1, b)):
        sizes += DECAY ** (2 * b - 4) * np.maximum(np.arange(longest + 1) + 2 - b, 0)
    return np.sqrt(np.maximum(sizes, 1))


_NORMS = _norms(63)


class SubsequenceClassifier:
    """Scores words by their gapped subsequences and a text by its two most toxic words.

    The kernel of two words is the product of their vectors of weighted three-character
    subsequences. The machine is trained on the kernel values to the landmarks; as both are
    linear in these vectors, the trained machine is one weight for each subsequence.
    """

    def __init__(self) -> None:
        self.weights = np.zeros(1 << 18, dtype=np.float32)
        self.bias = -1.0
        self.combine = np.array([1.0, 1.0, 0.0])

    def word_scores(self, text: bytes) -> np.ndarray:
        return self.scores_of(symbols(text))

    def scores_of(self, codes: np.ndarray) -> np.ndarray:
        """The score of each word in a text of symbols."""
        gaps = np.flatnonzero(codes == 0)
        if len(gaps) < 2:
            return np.zeros(0)
        total = np.zeros(len(codes), dtype=np.float32)
        for triples, weight in subsequences(codes):
            total[: len(weight)] += weight * self.weights.take(triples, mode="clip")
        sums = np.add.reduceat(total, gaps[:-1])
        return sums / _NORMS[np.minimum(np.diff(gaps) - 1, len(_NORMS) - 1)] + self.bias

    def top_two(self, text: bytes) -> np.ndarray:
        scores = np.concatenate([[-2.0, -2.0], self.word_scores(text)])
        return np.append(np.clip(np.partition(scores, -2)[-2:][::-1], -2, 2), 1.0)

    def score(self, text: bytes) -> float:
        return float(1 / (1 + np.exp(-(self.top_two(text) @ self.combine))))

    def fit(self, rows: list[tuple[bytes, int]], landmarks: int = LANDMARKS) -> SubsequenceClassifier:
        """Learn from texts labelled 1 (toxic) or 0.

        A toxic text's label says that some of its words are toxic, not which. Its witnesses are
        taken as these: of the words that toxic texts hold far more often than others, the few that
        most toxic texts share. All words of other texts are clean.
        """
        toxic, clean = Counter(), Counter()
        sizes = [0, 0]
        for text, label in rows:
            sizes[label] += 1
            (toxic if label else clean).update(set(_words(text)))
        if not all(sizes):
            return self
        telling = {w: n for w, n in toxic.items() if (n + 0.1) / (sizes[1] + 1) >= 8 * (clean[w] + 0.1) / (sizes[0] + 1)}
        witnesses = Counter()
        for text, label in rows:
            if label:
                known = sorted({w for w in _words(text) if w in telling}, key=lambda w: (-telling[w], w))
                # A text with one toxic word has no second: what follows is far less common.
                witnesses.update(w for w in known[:WITNESSES] if 4 * telling[w] >= telling[known[0]])
        bad = sorted((w for w, n in witnesses.items() if n >= 3), key=lambda w: (-witnesses[w], w))[: landmarks // 2]
        if not bad:
            return self
        good = sorted(clean, key=lambda w: (-clean[w], w))
        used = good[:2000]
        every = _Words(good)
        for _ in range(ROUNDS):
            self._fit_words(bad, used, landmarks)
            hardest = np.argsort(-every.scores(self), kind="stable")[:2000]
            used = list(dict.fromkeys([*used, *(good[i] for i in hardest)]))
        top = np.array([self.top_two(text) for text, _ in rows])
        self.combine = _logistic(top, np.array([label for _, label in rows], dtype=float))
        return self

    def _fit_words(self, bad: list[bytes], good: list[bytes], landmarks: int) -> None:
        words = bad + good
        side = np.repeat([1.0, -1.0], [len(bad), len(good)])
        others = good[-(landmarks - len(bad)) :]
        marks = bad + others
        rows = [_vector(w) for w in marks]
        columns = np.unique(np.concatenate([keys for keys, _ in rows]))
        landmark = np.zeros((len(columns) + 1, len(marks)))
        for i, (keys, values) in enumerate(rows):
            np.add.at(landmark, (np.searchsorted(columns, keys), i), values)
        values, vectors = np.linalg.eigh(landmark.T @ landmark)
        kept = values > 1e-6 * values[-1]
        project = landmark @ (vectors[:, kept] / np.sqrt(values[kept]))
        place = np.full(1 << 18, len(columns))
        place[columns] = np.arange(len(columns))
        features = np.ones((len(words), project.shape[1] + 1))
        for i, word in enumerate(words):
            keys, values = _vector(word)
            features[i, :-1] = values @ project[place[keys]]
        plane = _margin_plane(features, side)
        self.weights[columns] = (project @ plane[:-1])[:-1]
        self.bias = float(plane[-1])


class _Words:
    """Words of symbols, laid out as one text."""

    def __init__(self, words: list[bytes]):
        self.codes = np.frombuffer(b"\0" + b"".join(w + b"\0" for w in words), dtype=np.uint8)

    def scores(self, model: SubsequenceClassifier) -> np.ndarray:
        return model.scores_of(self.codes)


def _words(text: bytes) -> Iterator[bytes]:
    codes = symbols(text)
    return (w for w in codes.tobytes().split(b"\0") if w)


def _vector(word: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The subsequences of a word of symbols and their weights, scaled by the word's norm."""
    codes = np.frombuffer(b"\0" + word + b"\0", dtype=np.uint8)
    keys, values = (np.concatenate(x) for x in zip(*subsequences(codes), strict=True))
    return keys[values > 0], values[values > 0] / _NORMS[min(len(word), len(_NORMS) - 1)]


def _margin_plane(features: np.ndarray, side: np.ndarray, cost: float = 1000.0) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, by Newton steps; classes weigh alike."""
    weight = cost * len(side) / 2 / np.where(side > 0, (side > 0).sum(), (side < 0).sum()) / 100
    plane = np.zeros(features.shape[1])
    keep = np.eye(len(plane))
    keep[-1, -1] = 1e-6
    for _ in range(30):
        active = side * (features @ plane) < 1
        x = features[active] * weight[active, None]
        new = np.linalg.solve(keep + features[active].T @ x, x.T @ side[active])
        if np.allclose(new, plane, atol=1e-6):
            break
        plane = new
    return plane


def _logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression with a little shrinkage, by Newton steps."""
    plane = np.zeros(features.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(features @ plane, -30, 30)))
        slope = features.T @ (p - labels) + 0.1 * plane
        plane = plane - np.linalg.solve(features.T @ (features * (p * (1 - p))[:, None]) + 0.1 * np.eye(len(plane)), slope)
    return plane


def fit_toxicity(docs: DataFrame, labels: DataFrame, target: str = "toxic", per_class: int = PER_CLASS, max_bytes: int = MAX_FIT_BYTES) -> SubsequenceClassifier:
    """Fit on up to ``per_class`` labelled documents of each class, each of at most ``max_bytes``.

    Without rows of both classes nothing is taken as toxic.
    """
    return SubsequenceClassifier().fit(labelled_sample(docs, labels, target, per_class, max_bytes))


def score_toxicity(docs: DataFrame, model: SubsequenceClassifier, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with ``score``, the probability that the whole text is toxic; a null text scores as an empty one."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches, text):
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array([model.score(t) for t in texts], pa.float64())], names=[*rows.schema.names, score])

    names = [c for c in docs.columns if c != score]
    return docs.select([F.col(f"`{c}`") for c in names]).mapInArrow(add, docs.select(names).schema.add(score, "double"))


def drop_toxic(docs: DataFrame, model: SubsequenceClassifier, threshold: float, text: str = "text") -> DataFrame:
    """The documents that score below ``threshold``, with their columns as they were."""

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches, text):
            yield rows.filter(pa.array([model.score(t) < threshold for t in texts]))

    return docs.mapInArrow(keep, docs.schema)
