"""Find and mend faults in the structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn and then pairs of a user's and an
assistant's turn. A turn may be kept, deleted, or given to the other side, and empty turns may be
inserted. What the cheapest edits are depends only on each turn's role and fault, so conversations
become short strings of symbols. Pairs of symbols that recur are replaced by rules, as often as
pairs recur, and each rule's costs are worked out once for all conversations that hold it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monsoon.session import checkpoint_root

SPACES = " \t\n\x0b\f\r"
#: Costs of edits, and of leaving a turn that breaks off.
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: Symbols that are compressed together; a longer conversation is compressed in parts.
BLOCK = 1 << 15

#: Where a conversation stands: at its start, after a system, a user's or an assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
SOUND_ENDS = (START, ASSISTANT)
#: Whose turn is next, as the state after it.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}

#: A symbol is four times a turn's fault plus its role's state, or zero for another role.
SOUND, BROKEN_OFF, WORTHLESS = range(3)
TERMINALS = 12


class Rope:
    """A text made of two others, so that joining costs the same at any length."""

    __slots__ = ("length", "parts")

    def __init__(self, *parts: Rope | str) -> None:
        self.parts = parts
        self.length = sum(p.length if isinstance(p, Rope) else len(p) for p in parts)

    def __str__(self) -> str:
        found, left = [], [self]
        while left:
            part = left.pop()
            if isinstance(part, str):
                found.append(part)
            else:
                left.extend(reversed(part.parts))
        return "".join(found)

    def __lt__(self, other: Rope) -> bool:
        mine, others = [self], [other]
        while mine and others:
            a, b = mine.pop(), others.pop()
            if a is b:
                continue
            if isinstance(a, Rope) and (isinstance(b, str) or a.length >= b.length):
                mine.extend(reversed(a.parts))
                others.append(b)
            elif isinstance(b, Rope):
                others.extend(reversed(b.parts))
                mine.append(a)
            else:
                shared = min(len(a), len(b))
                if a[:shared] != b[:shared]:
                    return a < b
                mine += [a[shared:]] * (len(a) > shared)
                others += [b[shared:]] * (len(b) > shared)
        return bool(others)


#: For each pair of states the least cost of getting from one to the other, and its edits.
Transfer = dict[tuple[int, int], tuple[int, Rope]]


def _least(options: Iterable[tuple]) -> dict:
    """The cheapest way for each key, such as a pair of states; of equal ones, that whose edits sort first."""
    best: dict = {}
    for states, way in options:
        if states not in best or way[0] < best[states][0] or (way[0] == best[states][0] and way[1] < best[states][1]):
            best[states] = way
    return best


def joined(first: Transfer, second: Transfer) -> Transfer:
    """The min-plus product: the cheapest ways through ``first`` and then ``second``."""
    return _least(
        ((a, c), (first[a, b][0] + second[b, c][0], Rope(first[a, b][1], second[b, c][1]))) for a, b, c in product(STATES, repeat=3) if (a, b) in first and (b, c) in second
    )


def _insertions() -> Transfer:
    once = {(state, NEXT[state]): (INSERT, Rope("I")) for state in STATES}
    none = {(state, state): (0, Rope("")) for state in STATES}
    return _least([*none.items(), *once.items(), *joined(once, once).items()])


INSERTIONS = _insertions()


def turn_transfer(symbol: int) -> Transfer:
    """Ways to deal with one turn, with insertions before it."""
    fault, role = divmod(symbol, 4)
    ways = [((state, state), (DELETE, Rope("D"))) for state in STATES]
    if fault != WORTHLESS:
        extra = TRUNCATED * (fault == BROKEN_OFF)
        ways += [((state, NEXT[state]), (REROLE + extra, Rope("R"))) for state in STATES]
        ways += [((state, role), (extra, Rope("K"))) for state in STATES if role and (role == NEXT[state] or (state, role) == (START, SYSTEM))]
    return joined(INSERTIONS, _least(ways))


#: For each symbol of a single turn, the ways to deal with it.
TURNS = [turn_transfer(symbol) for symbol in range(TERMINALS)]


def compress(symbols: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Replace the most frequent pair of neighbours by a new symbol until no pair occurs twice.

    Negative symbols stand between conversations and are in no pair. Returns what is left, and the
    pair behind each new symbol, of which the first is ``TERMINALS``.
    """
    rules: list[tuple[int, int]] = []
    while len(symbols) > 1:
        sound = (symbols[:-1] >= 0) & (symbols[1:] >= 0)
        pairs, counts = np.unique((symbols[:-1] << 32 | symbols[1:])[sound], return_counts=True)
        if not len(pairs) or counts.max() < 2:
            break
        pair = int(pairs[counts.argmax()])
        left, right = pair >> 32, pair & 0xFFFFFFFF
        at = np.flatnonzero(sound & (symbols[:-1] == left) & (symbols[1:] == right))
        if left == right:  # of overlapping places in a run, every second one
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
        symbols[at] = TERMINALS + len(rules)
        symbols = np.delete(symbols, at + 1)
        rules.append((left, right))
    return symbols, rules


def cheapest_edits(conversations: list[bytes]) -> list[tuple[int, str]]:
    """Cost and edits for each conversation, given as one byte for each turn's symbol."""
    known = dict.fromkeys(conversations)
    symbols = np.frombuffer(b"".join(c + b"\xff" for c in known), np.int8).astype(np.int64)
    nothing = {(START, START): (0, Rope(""))}
    now, found = nothing, []
    for first in range(0, len(symbols), BLOCK):
        left, rules = compress(symbols[first : first + BLOCK])
        transfers = TURNS.copy()
        for pair in rules:
            transfers.append(joined(transfers[pair[0]], transfers[pair[1]]))
        for symbol in left.tolist():
            if symbol >= 0:
                now = joined(now, transfers[symbol])
            else:
                ends = joined(now, INSERTIONS)
                cost, edits = _least((START, ends[START, end]) for end in SOUND_ENDS if (START, end) in ends)[START]
                found.append((cost, str(edits)))
                now = nothing
    known = dict(zip(known, found, strict=True))
    return [known[c] for c in conversations]


def diagnose(turns: DataFrame) -> DataFrame:
    """Count each conversation's faults and find its cheapest edits.

    Returns ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit``. Of a turn's faults
    the first counts: blank, the same role and text as an earlier turn, or an end without
    punctuation. ``illegal`` counts neighbours whose roles can't follow each other, ``gaps`` the
    missing turn numbers. ``audit`` has a letter for each edit: keep, rerole, delete, insert.

    Null roles and texts count as empty, and all rows with a null id as one conversation. Turns of
    the same number are ordered by role, then by a hash of the text. Texts don't leave the scan,
    and a conversation is read as a stream of which a task keeps one byte a turn.
    """
    bare = F.rtrim("text", F.lit(SPACES))
    fault = F.when(bare == "", WORTHLESS).when(F.right(bare, F.lit(1)).isin(".", "!", "?"), SOUND).otherwise(BROKEN_OFF)
    known = _filled(turns).select("conv_id", "turn", "role", F.sha2("text", 256).alias("same"), F.xxhash64("text").alias("place"), fault.alias("fault"))
    order = [F.col("turn").asc_nulls_first(), "role", "place"]
    # The window's keys begin with the column that the rows are dealt by, so it needs no shuffle of its own.
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "same").orderBy(*order)) > 1
    read = known.repartition("conv_id").withColumn("earlier", earlier).sortWithinPartitions("conv_id", *order)
    kind = turns.schema["conv_id"].dataType.simpleString()
    columns = f"conv_id {kind}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"
    return read.select("conv_id", "turn", F.left("role", F.lit(1)).alias("role"), "fault", "earlier").mapInArrow(_diagnosed, columns)


def _filled(turns: DataFrame) -> DataFrame:
    return turns.select("conv_id", F.col("turn").cast("bigint"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))


class _Faults:
    """Running counts over one conversation's turns."""

    def __init__(self, conv_id: object) -> None:
        self.conv_id, self.symbols = conv_id, bytearray()
        self.first = self.last = self.before = None
        self.numbers = self.blank = self.duplicate = self.truncated = self.illegal = 0

    def add(self, turn: int | None, role: str, fault: int, earlier: bool) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.numbers += 1
        self.blank += fault == WORTHLESS
        self.duplicate += earlier and fault != WORTHLESS
        self.truncated += fault == BROKEN_OFF and not earlier
        self.illegal += self.before is not None and self.before + role not in ("su", "ua", "au")
        self.before = role
        self.symbols.append(4 * (WORTHLESS if earlier else fault) + ROLES.get(role, 0))

    def counts(self) -> tuple:
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return self.conv_id, gaps, self.blank, self.duplicate, self.truncated, self.illegal


def _diagnosed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def finished(block: list[_Faults]) -> pa.RecordBatch:
        rows = [(*c.counts(), *edits) for c, edits in zip(block, cheapest_edits([bytes(c.symbols) for c in block]), strict=True)]
        types = [kind, *[pa.int64()] * 6, pa.string()]
        names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    block, size, kind = [], 0, None
    for batch in batches:
        kind = batch.schema.field(0).type
        for conv_id, *turn in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if not block or block[-1].conv_id != conv_id:
                if size >= BLOCK:
                    yield finished(block)
                    block, size = [], 0
                block.append(_Faults(conv_id))
            block[-1].add(*turn)
            size += 1
    if block:
        yield finished(block)


def repair(turns: DataFrame, diagnosed: DataFrame) -> DataFrame:
    """Carry out the edits of ``diagnosed``: one row ``conv_id, place, role, text`` for each turn that is left or inserted.

    Rows of a conversation follow each other in one partition, in order. The edits travel as a row
    before the conversation's turns, so a task holds them and one batch of turns.
    """
    rows = _filled(turns).select("conv_id", F.lit(1).alias("part"), "turn", "role", "text")
    edits = diagnosed.select("conv_id", F.lit(0).alias("part"), F.lit(None).cast("bigint").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"))
    read = rows.unionAll(edits).repartition("conv_id").sortWithinPartitions("conv_id", "part", F.col("turn").asc_nulls_first(), "role", F.xxhash64("text"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    return read.select("conv_id", "part", "role", "text").mapInArrow(_repaired, f"conv_id {kind}, place bigint, role string, text string")


class _Editor:
    """Carries out one conversation's edits, turn by turn."""

    def __init__(self, conv_id: object, audit: str) -> None:
        self.conv_id, self.audit, self.at, self.place, self.state = conv_id, audit, 0, 0, START

    def inserted(self) -> Iterator[tuple]:
        while self.audit[self.at : self.at + 1] == "I":
            self.at += 1
            yield self._put(ROLE_NAMES[NEXT[self.state]], "")

    def edited(self, role: str, text: str) -> Iterator[tuple]:
        edit = self.audit[self.at]
        self.at += 1
        if edit != "D":
            yield self._put(role if edit == "K" else ROLE_NAMES[NEXT[self.state]], text)
        yield from self.inserted()

    def _put(self, role: str, text: str) -> tuple:
        self.state, self.place = ROLES[role[0]], self.place + 1
        return self.conv_id, self.place - 1, role, text


def _repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    editor = None
    for batch in batches:
        rows: list[tuple] = []
        for conv_id, part, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if part:
                rows += editor.edited(role, text)
            else:
                editor = _Editor(conv_id, text)
                rows += editor.inserted()
        types = [batch.schema.field(0).type, pa.int64(), pa.string(), pa.string()]
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["conv_id", "place", "role", "text"])


def digest_turns(repaired: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256`` of the rows that ``repair`` returns, as lines of role, colon and text."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest, kind = None, None, pa.int64()
        for batch in batches:
            kind, done = batch.schema.field(0).type, []
            for conv_id, place, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if place == 0:
                    done += [(now, digest.hexdigest())] if digest else []
                    now, digest = conv_id, hashlib.sha256()
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield made(done, kind)
        yield made([(now, digest.hexdigest())] if digest else [], kind)

    def made(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], kind), pa.array([r[1] for r in rows], pa.string())], names=["conv_id", "repaired_sha256"])

    return repaired.mapInArrow(read, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")


def repair_digests(turns: DataFrame) -> DataFrame:
    """What ``diagnose`` returns, with ``repaired_sha256`` of what each conversation becomes; an emptied one has the hash of no text."""
    checkpoint_root(turns.sparkSession)
    diagnosed = diagnose(turns).checkpoint()
    digests = digest_turns(repair(turns, diagnosed)).withColumnRenamed("conv_id", "repaired_id")
    joined_rows = diagnosed.join(digests, F.col("conv_id").eqNullSafe(F.col("repaired_id")), "left")
    return joined_rows.select(*diagnosed.columns, F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
