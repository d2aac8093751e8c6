"""Pack documents into fixed-size training sequences without related documents side by side."""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPACITY = 8192
GROUP_ROWS = 4096


def best_fit(sizes: list[int], sources: list[int], clusters: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Bin and offset of each item, placed in the order given.

    Open bins are kept in order of the room left. A search starts at the first bin with enough
    room and goes on to roomier ones until the item's source and cluster are free in a bin's
    bitmaps, so it ends at the tightest bin that takes the item; else a new bin is opened. A
    source or cluster below zero conflicts with nothing.
    """
    room: list[tuple[int, int]] = []
    held_sources: list[int] = []
    held_clusters: list[int] = []
    bins, offsets = [], []
    for size, source, cluster in zip(sizes, sources, clusters, strict=True):
        source_bit = 1 << source if source >= 0 else 0
        cluster_bit = 1 << cluster if cluster >= 0 else 0
        for at in range(bisect_left(room, (size, -1)), len(room)):
            left, chosen = room[at]
            if not (held_sources[chosen] & source_bit or held_clusters[chosen] & cluster_bit):
                del room[at]
                break
        else:
            left, chosen = capacity, len(held_sources)
            held_sources.append(0)
            held_clusters.append(0)
        held_sources[chosen] |= source_bit
        held_clusters[chosen] |= cluster_bit
        bins.append(chosen)
        offsets.append(capacity - left)
        if left > size:
            insort(room, (left - size, chosen))
    return bins, offsets


def _repeated(values: pd.Series) -> list[int]:
    """Small numbers for the values that occur more than once; -1 for the others and for nulls."""
    often = values[values.notna() & values.duplicated(keep=False)]
    return pd.Series(pd.factorize(often)[0], index=often.index).reindex(values.index, fill_value=-1).tolist()


def pack(docs: DataFrame, size: Column, source: Column, cluster: Column, capacity: int = CAPACITY, group_rows: int = GROUP_ROWS, doc_id: str = "doc_id") -> DataFrame:
    """Assign every document to bins of ``capacity``, best fit, largest first.

    No bin holds two documents of one source or of one duplicate cluster; a null source or cluster
    conflicts with nothing. A document larger than a bin fills whole bins of its own, and the rest
    of it is packed like any other.

    Returns one row for each piece: ``doc_id, piece, piece_start, piece_size, bin_id, bin_offset``.
    Bins are filled in groups of about ``group_rows`` documents, dealt by hash, so a source that
    holds a third of all rows is spread over all of them. Rows without an id are packed too.
    """
    groups = F.lit(max(1, -(-docs.count() // group_rows)))
    rows = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.greatest(F.coalesce(size, F.lit(0)), F.lit(0)).cast("bigint").alias("size"),
        F.xxhash64(source).alias("source_hash"),
        source.isNull().alias("no_source"),
        cluster.cast("bigint").alias("cluster"),
    )
    rows = rows.withColumn("bin_group", F.pmod(F.xxhash64("doc_id", "size", "cluster"), groups))

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        group = group.assign(rest=group["size"] % capacity, source=group["source_hash"].mask(group["no_source"]))
        group = group.sort_values(["rest", "doc_id", "size", "source_hash"], ascending=[False, True, True, True], kind="stable").reset_index(drop=True)
        whole = group["size"] // capacity
        # An empty document still has its place.
        last = group[(group["rest"] > 0) | (whole == 0)]
        bins, offsets = best_fit(last["rest"].tolist(), _repeated(last["source"]), _repeated(last["cluster"]), capacity)
        last = last.assign(piece=whole[last.index], piece_size=last["rest"], bin=bins, bin_offset=offsets)
        full = group.loc[group.index.repeat(whole)]
        full = full.assign(piece=full.groupby(level=0).cumcount(), piece_size=capacity, bin=range(len(bins), len(bins) + len(full)), bin_offset=0)
        out = pd.concat([last, full])
        return out.assign(piece_start=out["piece"] * capacity, bin_id=out["bin_group"] * (1 << 32) + out["bin"])[["doc_id", "piece", "piece_start", "piece_size", "bin_id", "bin_offset"]]

    kind = docs.schema[doc_id].dataType.simpleString()
    return rows.groupBy("bin_group").applyInPandas(fill, f"doc_id {kind}, piece bigint, piece_start bigint, piece_size bigint, bin_id bigint, bin_offset bigint")
