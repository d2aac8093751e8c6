"""Encode texts with a SentencePiece model, keeping for every piece the bytes of the text it stands for."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

SPACE, MARK = ord(" "), "▁".encode()
#: Rows encoded before they leave a task, so that few arrays of pieces are held at once.
ROWS = 500


@dataclass
class Aligned:
    """Normalised bytes of a text, and where in the text each came from; one more place marks the end."""

    data: np.ndarray
    places: np.ndarray


def read_character_map(compiled: bytes) -> dict[bytes, bytes]:
    """What a model's compiled character map replaces, and by what.

    The map is a double-array trie of 32-bit units, preceded by its length in bytes and followed by
    the replacements, each ended by a zero byte. A unit holds its own label in its low byte, the
    distance to its children from bit 10 on (in steps of 256 if bit 9 is set), and in bit 8 whether
    a value follows.
    """
    if not compiled:
        return {}
    length = int.from_bytes(compiled[:4], "little")
    units = np.frombuffer(compiled[4 : 4 + length], "<u4").astype(np.int64)
    texts = compiled[4 + length :]
    children = (units >> 10) << ((units & 512) >> 6)
    labels = np.arange(1, 256)
    found, open_nodes = {}, [(b"", int(children[0]))]
    while open_nodes:
        prefix, base = open_nodes.pop()
        at = base ^ labels
        at = np.where(at < len(units), at, 0)
        for label in labels[(units[at] & 0x800000FF) == labels].tolist():
            node = base ^ label
            below = node ^ int(children[node])
            source = prefix + bytes([label])
            if units[node] & 256:
                start = int(units[below] & 0x7FFFFFFF)
                found[source] = texts[start : texts.index(b"\0", start)]
            open_nodes.append((source, below))
    return found


class PieceEncoder:
    """A SentencePiece model whose normalisation runs here, so that pieces can be traced back.

    The model's own library merges the normalised text into pieces. Models must have byte pieces
    for unknown characters, and neither symbols of the user's own nor spaces at the end of words.
    """

    def __init__(self, model: bytes) -> None:
        proto = ModelProto.FromString(model)
        self.rules = ModelProto.FromString(model).normalizer_spec
        if not proto.trainer_spec.byte_fallback or proto.trainer_spec.treat_whitespace_as_suffix or any(p.type == p.USER_DEFINED for p in proto.pieces):
            raise ValueError("the model has no byte pieces, spaces at the end of words, or symbols of the user's own")
        self.whole = SentencePieceProcessor(model_proto=model)
        self.replaced = read_character_map(self.rules.precompiled_charsmap)
        self.longest = max(map(len, self.replaced), default=0)
        self.first = re.compile(b"[" + re.escape(bytes({s[0] for s in self.replaced})) + b"]") if self.replaced else None
        proto.normalizer_spec.Clear()
        proto.normalizer_spec.name = "identity"
        proto.normalizer_spec.add_dummy_prefix = proto.normalizer_spec.remove_extra_whitespaces = proto.normalizer_spec.escape_whitespaces = False
        self.merger = SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.lengths = np.array([1 if p.type == p.BYTE else len(p.piece.encode()) for p in proto.pieces])

    def normalise(self, text: str) -> Aligned:
        """``text`` as the model reads it: characters mapped, spaces trimmed and marked as it asks for."""
        source = text.encode()
        data, places = self._mapped(source)
        end = len(source)
        if self.rules.remove_extra_whitespaces:
            space = data == SPACE
            keep = ~space | np.concatenate([[False], ~space[:-1]]) if len(data) else space
            kept = np.flatnonzero(keep)
            if len(kept) and space[kept[-1]]:
                end, kept = int(places[kept[-1]]), kept[:-1]
            data, places = data[kept], places[kept]
        if len(data) and self.rules.add_dummy_prefix:
            data, places = np.concatenate([[np.uint8(SPACE)], data]), np.concatenate([places[:1], places])
        if self.rules.escape_whitespaces:
            space = data == SPACE
            widths = np.where(space, len(MARK), 1)
            first = (np.cumsum(widths) - widths)[space]
            data, places = np.repeat(data, widths), np.repeat(places, widths)
            for i, byte in enumerate(MARK):
                data[first + i] = byte
        return Aligned(data, np.append(places, end))

    def _mapped(self, source: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The longest mapped prefix is replaced at each place, from the start on; other characters stay."""
        parts, places, done, at = [], [], 0, 0
        while self.first and (match := self.first.search(source, at)):
            at = match.start()
            size = next((n for n in range(min(self.longest, len(source) - at), 0, -1) if source[at : at + n] in self.replaced), 0)
            if not size:
                at += 1
                while at < len(source) and source[at] & 0xC0 == 0x80:
                    at += 1
                continue
            new = self.replaced[source[at : at + size]]
            parts += [source[done:at], new]
            places += [np.arange(done, at), np.full(len(new), at)]
            done = at = at + size
        data = b"".join([*parts, source[done:]])
        return np.frombuffer(data, np.uint8), np.concatenate([*places, np.arange(done, len(source))])

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids with begin and end, and for each the first byte of ``text`` it stands for and the one after its last."""
        read = self.normalise(text)
        ids = self.merger.encode_as_numpy(read.data.tobytes().decode()).astype(np.int32) if len(read.data) else np.zeros(0, np.int32)
        cuts = read.places[np.concatenate([[0], np.cumsum(self.lengths[ids])])]
        ids = np.concatenate([[self.whole.bos_id()], ids, [self.whole.eos_id()]]).astype(np.int32)
        return ids, np.concatenate([cuts[:1], cuts]).astype(np.int32), np.concatenate([cuts, cuts[-1:]]).astype(np.int32)

    def decode(self, ids: list[int]) -> str:
        return self.whole.decode(ids)


@lru_cache(maxsize=2)
def encoder(model: bytes) -> PieceEncoder:
    """One encoder for each model in a process."""
    return PieceEncoder(model)


def encode_texts(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """``docs`` with ``ids``, ``starts`` and ``ends``: the pieces of each whole text and their places in its UTF-8 bytes.

    ``model`` is the content of a model file. A null text is read as an empty one, which has the
    begin and end ids only. Columns by the added names are replaced; repeated rows stay.
    """
    names = ["ids", "starts", "ends"]

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            encoded = [encoder(model).encode(t or "") for t in batch.column(batch.schema.get_field_index(text)).to_pylist()]
            offsets = pa.array(np.cumsum([0, *(len(e[0]) for e in encoded)]), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(part))) for part in zip(*encoded, strict=True)]
            kept = [i for i, name in enumerate(batch.schema.names) if name not in names]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), *lists], names=[*(batch.schema.names[i] for i in kept), *names])

    fields = [f for f in docs.schema if f.name not in names]
    return docs.mapInArrow(add, StructType([*fields, *(StructField(n, ArrayType(IntegerType())) for n in names)]))


def digest_pieces(encoded: DataFrame, model: bytes, doc_id: str = "doc_id") -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of encoded texts: their ids as 32-bit numbers, and what these decode to."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            rows = [ids.values.to_numpy() for ids in batch.column(1)]
            hashed = [hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest() for ids in rows]
            decoded = [hashlib.sha256(encoder(model).decode(ids.tolist()).encode()).hexdigest() for ids in rows]
            columns = [batch.column(0), pa.array([len(ids) for ids in rows], pa.int64()), pa.array(hashed, pa.string()), pa.array(decoded, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=[doc_id, "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = encoded.schema[doc_id].dataType.simpleString()
    return encoded.select(doc_id, "ids").mapInArrow(add, f"`{doc_id}` {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(first, ROWS) for batch in batches for first in range(0, batch.num_rows, ROWS))
