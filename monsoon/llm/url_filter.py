"""Allow or block urls: by rules for hosts and paths, and by boosted trees where no rule fits."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """Fits ``host``, its subdomains, and of these every path that starts with ``path``."""

    allow: bool
    host: str
    path: str


FEATURES = [
    "url_length", "host_length", "path_length", "depth", "labels", "digit_share", "hyphens", "entropy",
    "parameters", "has_fragment", "is_https", "suffix_share", "suffix_blocked",
]
MAX_FIT_ROWS = 20_000


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as ``struct<rule, allow>``, or null."""
    chosen = F.lit(None).cast("struct<rule:string,allow:boolean>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path))
        chosen = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.allow).alias("allow"))).otherwise(chosen)
    return chosen


def _count(text: Column, char: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(char), F.lit("")))


def _entropy(text: Column) -> Column:
    """Bits a character, over the characters' frequencies in the text."""
    total = F.greatest(F.length(text), F.lit(1))
    share = lambda c: (F.length(text) - F.length(F.replace(text, c, F.lit("")))) / total
    return F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0), lambda total, c: total - F.when(share(c) > 0, share(c) * F.log2(share(c))).otherwise(0.0))


def lexical_features(urls: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``suffix`` (the host's last label) and the lexical features of each url."""
    text = F.coalesce(F.col(url), F.lit(""))
    host, path, query = F.col("host"), F.col("path"), F.regexp_extract(text, r"(?s)\?([^#]*)", 1)
    parts = urls.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    return parts.withColumns(
        {
            "suffix": F.substring_index("host", ".", -1),
            "url_length": F.length(text),
            "host_length": F.length(host),
            "path_length": F.length(path),
            "depth": _count(path, "/"),
            "labels": _count(host, "."),
            "digit_share": F.length(F.regexp_replace(text, "[^0-9]", "")) / F.greatest(F.length(text), F.lit(1)),
            "hyphens": _count(host, "-"),
            "entropy": _entropy(host),
            "parameters": F.when(query != "", _count(query, "&") + 1).otherwise(0),
            "has_fragment": F.contains(text, F.lit("#")).cast("int"),
            "is_https": F.startswith(text, F.lit("https")).cast("int"),
        }
    )


class UrlFilter(NamedTuple):
    """Fitted trees (none if the labels name one class only), the suffix table, and the share of blocked labels."""

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    blocked: float


def _vectors(urls: DataFrame, suffixes: DataFrame, blocked: float) -> DataFrame:
    known = urls.join(suffixes, "suffix", "left").na.fill({"suffix_share": 0.0, "suffix_blocked": blocked})
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(known)


def fit_url_filter(labelled: DataFrame, url: str = "url", label: str = "blocked", max_rows: int = MAX_FIT_ROWS) -> UrlFilter:
    """Fit boosted trees on urls labelled 1 (blocked) or 0.

    The suffix table counts every labelled url: how common the host's last label is and how often
    it is blocked, drawn towards the overall share. The trees see at most ``max_rows`` urls,
    chosen by hash. Rows with a null label are passed over.
    """
    rows = lexical_features(labelled.where(F.col(label).isNotNull()).select(F.col(url).alias("url"), F.col(label).cast("double").alias("label")))
    n, blocked = rows.agg(F.count("*"), F.coalesce(F.avg("label"), F.lit(0.0))).first()
    suffixes = rows.groupBy("suffix").agg((F.count("*") / max(n, 1)).alias("suffix_share"), ((F.sum("label") + 20 * blocked) / (F.count("*") + 20)).alias("suffix_blocked"))
    if blocked in (0.0, 1.0):
        return UrlFilter(None, suffixes, blocked)
    chosen = rows.orderBy(F.xxhash64("url"), "url").limit(max_rows)
    trees = GBTClassifier(maxIter=15, maxDepth=4, stepSize=0.2, seed=7).fit(_vectors(chosen, suffixes, blocked))
    return UrlFilter(trees, suffixes, blocked)


def judge_urls(pages: DataFrame, rules: list[Rule], model: UrlFilter, url: str = "url") -> DataFrame:
    """``pages`` with ``host, path, rule, verdict, block_score``.

    The longest rule that fits decides; without one, a url is blocked if the trees give that a
    probability over one half. A null url, or one without ``://``, has an empty host and path and
    is judged by what features it has. Columns of ``pages`` by the added names are replaced.
    """
    added = ["host", "path", "rule", "verdict", "block_score"]
    kept = [c for c in pages.columns if c not in added]
    rows = lexical_features(pages.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("page"), F.col(f"`{url}`").alias("url")))
    rows = _vectors(rows.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules)), model.suffixes, model.blocked)
    if model.trees is None:
        scored = rows.withColumn("block_score", F.lit(model.blocked))
    else:
        from pyspark.ml.functions import vector_to_array

        scored = model.trees.transform(rows).withColumn("block_score", vector_to_array("probability")[1])
    allow = F.coalesce("found.allow", F.col("block_score") <= 0.5)
    return scored.select("page.*", "host", "path", F.col("found.rule").alias("rule"), F.when(allow, "allow").otherwise("block").alias("verdict"), "block_score")
