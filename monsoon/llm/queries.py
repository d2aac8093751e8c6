"""The corpus operators with their production settings, each over the tables of one dataset folder."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon.llm import context_mixing, decontamination, licenses, near_duplicates, packing, piece_encoding, quality, toxicity, url_filter, whitening

URL_RULES = [
    url_filter.Rule(True, "com", "/"),
    url_filter.Rule(False, "example.com", "/en/"),
    url_filter.Rule(True, "www.example.com", "/en/"),
    url_filter.Rule(False, "net", "/es/"),
    url_filter.Rule(False, "net", "/fr/"),
]
GOOD = 0.3
TOXIC = 0.5
WORDS_PER_SHINGLE = 3
MAX_DISTANCE = 2
COMPONENTS = 8
PIECE_MODEL = "piece_bpe_32k.model"


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def id_fold(doc_id: str, folds: int) -> Column:
    """A lasting random fold for each id."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(folds))


def judged_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which pages to crawl: by rules, else by trees that learn from the urls that rules judge."""
    pages = _table(spark, sf_dir, "pages").select("page_id", "url")
    rule = url_filter.fitting_rule(url_filter.url_host(F.col("url")), url_filter.url_path(F.col("url")), URL_RULES)
    labelled = pages.select("url", (~rule["allow"]).cast("int").alias("blocked"))
    return url_filter.judge_urls(pages, URL_RULES, url_filter.fit_url_filter(labelled))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a passage like a benchmark item, with item, likeness and place."""
    return decontamination.find_leaks(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each document says about its licence; the score falls by a tenth for each letter that is wrong."""
    found = licenses.scan_licenses(_table(spark, sf_dir, "documents"))
    every = F.concat("phrases", "notices")

    def names(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(spans["label"])), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min("phrases.first_word").alias("first_word"),
        F.array_max("phrases.first_word").alias("last_word"),
        names(F.col("phrases")).alias("base_labels"),
        names(every).alias("labels"),
        F.coalesce(1 - F.array_min(every["errors"]) / 10, F.lit(0.0)).alias("score"),
        "notices",
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability that each document is good, learnt from the labels of four folds out of five."""
    docs, held_out = _table(spark, sf_dir, "documents"), id_fold("doc_id", 5) == 0
    model = quality.fit_quality(docs, _table(spark, sf_dir, "labels").where(~held_out))
    scored = quality.score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Training sequences of UTF-8 bytes, with one end mark a document; near duplicates never share one."""
    return pack_apart(_table(spark, sf_dir, "documents"))


def pack_apart(docs: DataFrame) -> DataFrame:
    """Pack documents of which some may be near duplicates. Empty texts are no duplicates of each other."""
    # All that packing needs of a row goes along as its id, so rows that share an id or have none stay apart.
    row = F.struct("doc_id", "source", F.octet_length("text").alias("bytes"))
    groups = near_duplicates.near_duplicates(docs.select(row.alias("row"), "text"), WORDS_PER_SHINGLE, MAX_DISTANCE, "row")
    rows = groups.select("doc_id.*", F.xxhash64("component_id").alias("cluster"))
    return packing.pack(rows, F.coalesce("bytes", F.lit(0)) + 1, F.col("source"), F.when(F.col("bytes") > 0, F.col("cluster")))


def pack_texts(docs: DataFrame) -> DataFrame:
    """Pack documents whose near duplicates are gone; equal texts never share a sequence."""
    return packing.pack(docs, F.octet_length("text") + 1, F.col("source"), F.when(F.col("text") != "", F.xxhash64("text")))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability that each document is toxic, learnt from the labels of four folds out of five."""
    docs, held_out = _table(spark, sf_dir, "documents"), id_fold("doc_id", 5) == 0
    model = toxicity.fit_toxicity(docs, _table(spark, sf_dir, "labels").where(~held_out))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's fingerprint and the near-duplicate group it belongs to."""
    groups = near_duplicates.near_duplicates(_table(spark, sf_dir, "documents"), WORDS_PER_SHINGLE, MAX_DISTANCE)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def text_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How probable each document is under models that learn from six folds out of seven."""
    held_out = id_fold("doc_id", 7) == 2
    scored = context_mixing.score_texts(_table(spark, sf_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding on the eight strongest principal components, one row for each component."""
    embeddings = _table(spark, sf_dir, "embeddings").select("vec_id", "embedding")
    model = whitening.fit_whitening(embeddings, COMPONENTS)
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    values = whitening.whiten(embeddings, model).select("vec_id", "deviation", F.posexplode("whitened").alias("position", "whitened"))
    return values.select(
        "vec_id",
        (F.col("position") + 1).alias("component"),
        F.lit(model.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, "position").alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def encoded_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's pieces and of what they decode to. The folder defaults to ``TOKENIZER_DIR``."""
    model = (Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / PIECE_MODEL).read_bytes()
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    return piece_encoding.digest_pieces(piece_encoding.encode_texts(docs, model), model)
