"""Piece encoding against the model's own library."""

from __future__ import annotations

import hashlib
import os
import random
import struct
from pathlib import Path

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from monsoon.llm import piece_encoding

# Made-up texts with odd spaces, marks, controls and characters that normalisation changes.
TEXTS = ["", " ", "Hello  world ", "▁a ▁", "\x00\x01\t\r\n x", "ﬁne ①② ｱｶﾞ é 한 　  x", "<s> </s> <0x41>", "漢字🧿 été", "a" * 3000 + " b" * 3000]


@pytest.fixture(scope="module")
def model():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    return (Path(folder) / "piece_bpe_32k.model").read_bytes()


def variants(model):
    yield model
    for trim in (False, True):
        proto = ModelProto.FromString(model)
        rules = ModelProto.FromString(SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()).normalizer_spec
        proto.normalizer_spec.precompiled_charsmap = rules.precompiled_charsmap
        proto.normalizer_spec.remove_extra_whitespaces = trim
        yield proto.SerializeToString()


def test_ids_equal_the_librarys(model):
    rng = random.Random(1)
    made = ["".join(rng.choices("ab  ▁　ﬁ①éｶﾞ\n​漢", k=rng.randint(0, 12))) for _ in range(2000)]
    for content in variants(model):
        own, library = piece_encoding.PieceEncoder(content), SentencePieceProcessor(model_proto=content)
        for text in TEXTS + made:
            assert own.encode(text)[0].tolist() == library.encode(text, add_bos=True, add_eos=True), repr(text)


def test_spans_cover_the_text(model):
    own = piece_encoding.PieceEncoder(model)
    for text in TEXTS:
        ids, starts, ends = own.encode(text)
        data = text.encode()
        assert b"".join(data[a:b] for a, b in zip(starts, ends, strict=True)) == data
        assert (starts[1:] == ends[:-1]).all() and len(ids) == len(starts)
    ids, starts, ends = own.encode("été x")
    assert [("été x".encode()[a:b]).decode() for a, b in zip(starts, ends, strict=True)][-2:] == [" x", ""]


def test_encoded_tables(spark, model):
    rows = [(i, t, "old") for i, t in enumerate([*TEXTS, None, "same", "same"])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids string")
    got = {r["doc_id"]: r for r in piece_encoding.digest_pieces(piece_encoding.encode_texts(docs, model), model).collect()}
    library = SentencePieceProcessor(model_proto=model)
    assert len(got) == len(rows)
    for doc_id, text, _ in rows:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        expected = (len(ids), hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(), hashlib.sha256(library.decode(ids).encode()).hexdigest())
        assert tuple(got[doc_id])[1:] == expected
    assert piece_encoding.encode_texts(docs.limit(0), model).count() == 0
