"""A bounded sample of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, target: str, per_class: int, max_bytes: int, doc_id: str = "doc_id", text: str = "text") -> list[tuple[bytes, int]]:
    """Up to ``per_class`` texts of each value 0 and 1 of ``target``, in an order set by their ids.

    Only texts of at most ``max_bytes`` bytes are taken, so the sample's size is bounded whatever
    the tables hold. Rows with a null id, text or label are passed over.
    """
    order = F.xxhash64(doc_id)
    chosen = None
    for value in (0, 1):
        part = labels.where(F.col(target) == value).select(doc_id, F.lit(value).alias("_label")).distinct().orderBy(order, doc_id).limit(per_class)
        chosen = part if chosen is None else chosen.unionAll(part)
    # At most 2 * per_class ids, so the join needs no shuffle of texts.
    texts = docs.where(F.octet_length(text) <= max_bytes).select(doc_id, text)
    rows = texts.join(F.broadcast(chosen), doc_id).select(doc_id, text, "_label").collect()
    return [(r[1].encode(), r[2]) for r in sorted(rows, key=lambda r: (hash(r[0]) * 0x9E3779B97F4A7C15 % (1 << 64), r[1]))]
