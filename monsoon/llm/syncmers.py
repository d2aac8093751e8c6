"""Document fingerprints from closed syncmers: word runs chosen by their own content alone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Scripts written without spaces give a word a character; other runs are cut at 24 characters.
WORD = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}]|[^\s\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}]{1,24}"
#: Words in an anchor. Its inner substrings are single words.
RUN = 3


def word_hashes(text: Column) -> Column:
    """A hash for each word of a text, in order; none for a null text."""
    return F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))


def anchors(hashes: Column) -> Column:
    """Closed syncmers of a column of word hashes, as an array of ``struct<position, anchor>``.

    A run of three words is one if its smallest word hash lies at an edge. Whether a run is
    chosen depends on nothing outside it, so a passage has the same anchors wherever it stands.
    A text of one or two words is one anchor, a text without words has none.
    """

    def made(position: Column, anchor: Column) -> Column:
        return F.struct(position.alias("position"), anchor.alias("anchor"))

    def run(h: Column, i: Column) -> Column:
        middle, last = F.get(hashes, i + 1), F.get(hashes, i + 2)
        at_edge = (middle >= h) | (middle >= last)
        return F.when(last.isNotNull() & at_edge, made(i, F.xxhash64(h, middle, last)))

    short = F.when(F.size(hashes) > 0, F.array(made(F.lit(0), F.xxhash64(hashes))))
    none = F.array(F.when(F.lit(False), made(F.lit(0), F.lit(0).cast("bigint"))))
    return F.array_compact(F.when(F.size(hashes) >= RUN, F.transform(hashes, run)).otherwise(F.coalesce(short, none)))


def as_text(marks: Column) -> Column:
    """A document's anchors in order, as numbers with spaces between them."""
    return F.array_join(marks["anchor"].cast("array<string>"), " ")


def likeness(a: Column, b: Column) -> Column:
    """Share of two texts' anchors that both have; 1 for two texts without words.

    An anchor counts at each of its positions, and each position is matched with at most one of
    the other text, wherever that lies.
    """
    # The lowest bit tells the texts apart, so that sorting puts equal anchors together, those of ``a`` first.
    of_a = F.transform(a["anchor"], lambda x: x.bitwiseAND(F.lit(-2).cast("bigint")))
    of_b = F.transform(b["anchor"], lambda x: x.bitwiseOR(F.lit(1).cast("bigint")))

    def match(state: Column, x: Column) -> Column:
        anchor, second = F.shiftright(x, 1), x.bitwiseAND(F.lit(1).cast("bigint"))
        free = F.when(state["anchor"] == anchor, state["free"]).otherwise(F.lit(0))
        matched = (second == 1) & (free > 0)
        left = F.when(second == 0, free + 1).when(free > 0, free - 1).otherwise(F.lit(0))
        return F.struct(anchor.alias("anchor"), left.alias("free"), (state["both"] + matched.cast("int")).alias("both"))

    start = F.struct(F.lit(0).cast("bigint").alias("anchor"), F.lit(0).alias("free"), F.lit(0).alias("both"))
    both = F.aggregate(F.sort_array(F.concat(of_a, of_b)), start, match, lambda state: state["both"])
    return F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(F.transform(F.array(both), lambda n: n / (F.size(a) + F.size(b) - n))[0])
