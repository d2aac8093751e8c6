"""Render conversations in a chat template that reads back exactly, with a mask of what to learn."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

#: A turn is its role between the first two marks, its text, and the last mark.
OPEN, BODY, CLOSE = "<|turn|>", "<|text|>", "<|end|>"
#: Strings that some tokenizer or template gives a meaning; none may occur inside a rendered text.
CONTROL = (OPEN, BODY, CLOSE, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>", "<|endoftext|>")
#: Breaks up control strings. Where a text holds it itself, it is doubled.
ESCAPE = "\u2060"
LEARNED_ROLE = "assistant"

_CONTROL = re.compile("|".join(re.escape(c[0]) + f"(?={re.escape(c[1:])})" for c in CONTROL))
_BROKEN = re.compile(f"{ESCAPE}(.|$)", re.DOTALL)


def escape(text: str) -> str:
    """Double every escape character, then put one, and a dot, behind the first character of control strings."""
    text = text.replace(ESCAPE, ESCAPE + ESCAPE)
    while True:
        broken = _CONTROL.sub(lambda m: f"{m.group()}{ESCAPE}.", text)
        if broken == text:
            return text
        text = broken


def unescape(text: str) -> str:
    return _BROKEN.sub(lambda m: ESCAPE if m.group(1) == ESCAPE else "", text)


def render(role: str, text: str) -> str:
    """One turn. Parts are escaped only if the turn does not read back as it was without."""
    turn = f"{OPEN}{role}{BODY}{text}{CLOSE}"
    if ESCAPE in turn or any(c in role or c in text for c in CONTROL) or parse(turn) != [(role, text)]:
        turn = f"{OPEN}{escape(role)}{BODY}{escape(text)}{CLOSE}"
        if parse(turn) != [(role, text)]:
            raise ValueError("a turn does not read back as it was")
    return turn


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns of a rendered conversation. Raises ``ValueError`` for anything else."""
    turns, at = [], 0
    while at < len(formatted):
        body = formatted.find(BODY, at)
        end = formatted.find(CLOSE, body)
        if not formatted.startswith(OPEN, at) or body < 0 or end < 0:
            raise ValueError(f"no turn at character {at}")
        turns.append((unescape(formatted[at + len(OPEN) : body]), unescape(formatted[body + len(BODY) : end])))
        at = end + len(CLOSE)
    return turns


def format_turns(turns: DataFrame) -> DataFrame:
    """``turns`` with ``formatted``, each turn as the template renders it, and ``learned``, whether its text is under the loss mask.

    A conversation's rendering is that of its turns one after the other. Null roles and texts are
    empty. Columns by the added names are replaced.
    """

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roles, texts = batch.column("role").to_pylist(), batch.column("text").to_pylist()
            formatted = [render(role or "", text or "") for role, text in zip(roles, texts, strict=True)]
            learned = [role == LEARNED_ROLE for role in roles]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(formatted), pa.array(learned)], names=[*batch.schema.names, "formatted", "learned"])

    kept = turns.drop("formatted", "learned")
    return kept.mapInArrow(add, StructType([*kept.schema, StructField("formatted", StringType()), StructField("learned", BooleanType())]))


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Read rendered conversations back and sum each up: its turns, and the text under the loss mask.

    Takes ``conv_id, turn, formatted, learned``. Returns ``conv_id, n_turns, turns_sha256,
    loss_chars, loss_sha256, formatted_chars``. Turns are streamed in order (equal turn numbers by
    their rendering), so a conversation of any length needs no more memory than its longest turn;
    as SHA-256 runs from start to end, each conversation is read by one task.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state, done = None, None, []
        for batch in batches:
            for conv_id, text, learned in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "learned")), strict=True):
                if state is None or conv_id != now:
                    if state:
                        done.append((now, *state.result()))
                    now, state = conv_id, _Digest()
                state.add(text, learned)
            if len(done) >= 1000:
                yield _digests(done, batch.schema.field("conv_id").type)
                done = []
        if state:
            yield _digests([*done, (now, *state.result())], pa.int64())

    ordered = formatted.select(F.col("conv_id").cast("bigint"), "turn", "formatted", "learned").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.mapInArrow(read, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")


class _Digest:
    def __init__(self) -> None:
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0

    def add(self, formatted: str, learned: bool) -> None:
        self.formatted_chars += len(formatted)
        for role, text in parse(formatted):
            self.n_turns += 1
            self.turns.update(f"{role}\n{text}\n".encode())
            if learned:
                self.loss.update(text.encode())
                self.loss_chars += len(text)

    def result(self) -> tuple:
        return self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.formatted_chars


def _digests(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    types = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)
