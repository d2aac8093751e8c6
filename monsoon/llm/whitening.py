"""Whiten embeddings: centred, turned onto their principal components, and scaled to unit variance."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from monsoon.llm.feast import leading_eigenpairs

#: Entries become whole numbers: this many steps to a unit, counted from the offset.
STEPS, OFFSET = 1024, 100_000
#: Tasks that add up what the scans found, so few covariances reach the driver at any number of scans.
MERGING_TASKS = 16


@dataclass
class Moments:
    """Count, exact sums, and scatter around the mean of whole-number vectors."""

    n: int
    sums: np.ndarray
    scatter: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        if not self.n or not other.n:
            return self if self.n else other
        apart = self.sums / self.n - other.sums / other.n
        between = np.outer(apart, apart) * (self.n * other.n / (self.n + other.n))
        return Moments(self.n + other.n, self.sums + other.sums, self.scatter + other.scatter + between)


@dataclass
class Whitening:
    """A fitted transform. ``components`` are unit eigenvectors as columns, by falling ``variances``."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def fit_whitening(embeddings: DataFrame, n_components: int, vector: str = "embedding") -> Whitening:
    """Fit to all vectors of ``embeddings`` that ``whiten`` would not drop.

    Each scan adds up its own vectors around their own mean, so the table is read once and only
    a matrix of the dimensions squared leaves a task. There are fewer components than asked for
    where the vectors vary in fewer directions, and none for one vector, equal ones, or none.
    """
    size = _usual_length(embeddings, vector)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _packed(reduce(Moments.__add__, (_moments(_whole_numbers(b.column(0), size)[1]) for b in batches), _none(size)))

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _packed(reduce(Moments.__add__, (m for b in batches for m in _unpacked(b.to_pylist())), _none(size)))

    kind = "n bigint, sums array<bigint>, scatter binary"
    found = embeddings.select(vector).mapInArrow(scan, kind).where("n > 0").repartition(MERGING_TASKS).mapInArrow(merge, kind)
    total = reduce(Moments.__add__, _unpacked(found.orderBy("n", "sums").collect()), _none(size))
    covariance = total.scatter / max(total.n, 1)
    variances, components = leading_eigenpairs(covariance, n_components)
    scaled = components / np.sqrt(variances)
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(len(variances))).max(initial=0)
    return Whitening(total.n, total.sums, components, variances, variances / max(np.trace(covariance), np.finfo(float).tiny), float(error))


def whiten(embeddings: DataFrame, model: Whitening, vector: str = "embedding") -> DataFrame:
    """``embeddings`` with ``whitened``, one value for each component, and ``deviation``.

    ``deviation`` is the squared distance from the mean, times the count squared, in whole steps;
    null where that is beyond a long. Columns by the added names are replaced. Rows are dropped
    whose vector is null, empty, of another length than most, or holds an entry that is null, not
    finite, or of 2^52 steps or more.
    """
    scaled = model.components / np.sqrt(model.variances)

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, steps = _whole_numbers(batch.column(batch.schema.get_field_index(vector)), len(model.sums))
            apart = steps * model.n - model.sums
            far = np.square(apart.astype(float)).sum(axis=1) >= 2.0**63
            deviation = pa.array(np.square(apart).sum(axis=1), mask=far)
            values = (apart / max(model.n, 1)) @ scaled
            offsets = np.arange(len(rows) + 1, dtype=np.int32) * values.shape[1]
            whitened = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.take(pa.array(rows)).columns, whitened, deviation], names=[*batch.schema.names, "whitened", "deviation"])

    kept = embeddings.drop(*{"whitened", "deviation"} - {vector})
    return kept.mapInArrow(add, StructType([*kept.schema, StructField("whitened", ArrayType(DoubleType())), StructField("deviation", LongType())]))


def _usual_length(embeddings: DataFrame, vector: str) -> int:
    """The most common length of vectors that hold no null and only finite numbers; the longer one of a tie."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    lengths = embeddings.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite).groupBy(F.size(vector).alias("length")).count()
    first = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return first["length"] if first else 0


def _whole_numbers(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the usable vectors of ``size`` entries, and these in whole steps."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    entries = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(lengths == size) if size else np.zeros(0, dtype=np.int64)
    first = (np.cumsum(lengths) - lengths)[rows]
    with np.errstate(over="ignore"):
        scaled = entries[first[:, None] + np.arange(size)] * STEPS
    usable = (np.abs(scaled) < 2.0**52).all(axis=1)
    return rows[usable], np.floor(scaled[usable]).astype(np.int64) + OFFSET


def _moments(steps: np.ndarray) -> Moments:
    if not len(steps):
        return _none(steps.shape[1])
    sums = steps.sum(axis=0)
    centred = steps - sums / len(steps)
    return Moments(len(steps), sums, centred.T @ centred)


def _none(size: int) -> Moments:
    return Moments(0, np.zeros(size, dtype=np.int64), np.zeros((size, size)))


def _packed(found: Moments) -> pa.RecordBatch:
    columns = [pa.array([found.n]), pa.array([found.sums.tolist()], pa.list_(pa.int64())), pa.array([found.scatter.tobytes()])]
    return pa.RecordBatch.from_arrays(columns, names=["n", "sums", "scatter"])


def _unpacked(rows: Iterable) -> Iterator[Moments]:
    for row in rows:
        size = len(row["sums"])
        yield Moments(row["n"], np.array(row["sums"], dtype=np.int64), np.frombuffer(row["scatter"]).reshape(size, size))
