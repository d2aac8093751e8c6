"""Near-duplicate removal where ids repeat or are missing."""

from __future__ import annotations

from monsoon.llm.near_duplicates import drop_near_duplicates


def test_no_text_is_lost_or_kept_twice(spark, tmp_path):
    a, b, c = (" ".join(f"{w}{i}" for i in range(60)) for w in ("red", "blue", "green"))
    rows = [(5, a), (7, a), (5, b), (3, b), (None, c), (None, c), (9, c), (9, c)]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(str(tmp_path / "docs"))
    kept = drop_near_duplicates(spark.read.parquet(str(tmp_path / "docs"))).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == sorted([(5, a), (3, b), (9, c)])
