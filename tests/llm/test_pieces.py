"""Pieces, source places and decoded texts, compared with the library that the model files belong to."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2

from quarry.llm.pieces import PIECE_MODEL, PieceModel, encode_texts


def plain_model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL), "rb") as file:
        return file.read()


def mapped_model() -> bytes:
    """The same pieces with a character map that folds compatible characters."""
    model = sentencepiece_model_pb2.ModelProto.FromString(plain_model())
    rules = sentencepiece_model_pb2.ModelProto.FromString(SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto())
    model.normalizer_spec.precompiled_charsmap = rules.normalizer_spec.precompiled_charsmap
    return model.SerializeToString()


def odd_texts() -> list[str]:
    # Made-up mixtures of spaces, accents, wide and folded characters, controls and piece names.
    parts = ["a", "the", " ", "  ", "▁", "é", "é", "ﬁ", "Ａ", "　", "\0", "\x07", "​", "日本", "😀", "ｶﾞ", "½", "\r\n", "<s>", "<0x0A>", "100", " ", "."]
    rng = random.Random(6)
    long_words = ["".join(rng.choices("thecaporé日", k=k)) for k in (99, 100, 101, 1500)]
    return ["", " ", "\n", *long_words, *["".join(rng.choices(parts, k=rng.randint(1, 50))) for _ in range(1500)]]


@pytest.mark.parametrize("content", [plain_model(), mapped_model()], ids=["plain", "with character map"])
def test_pieces_match_the_library(content):
    own, library = PieceModel(content), SentencePieceProcessor(model_proto=content)
    for text in odd_texts():
        ids, starts, ends = own.encode(text)
        assert ids.tolist() == library.encode(text, add_bos=True, add_eos=True), repr(text)
        assert own.decode(ids) == library.decode(ids.tolist())
        pieces = library.encode(text, return_type="proto").pieces if text else []
        assert list(zip(starts.tolist(), ends.tolist(), strict=True))[1:-1] == [(p.begin, p.end) for p in pieces], repr(text)


def test_encoded_rows(spark):
    long_text = " ".join(random.Random(1).choices(["word", "été", "x" * 300, "\n"], k=20_000))
    texts = [None, "", "a b", "a b", long_text]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "a b", "x")], "doc_id long, text string, ids string")
    found = {r["doc_id"]: r for r in encode_texts(rows, plain_model()).collect()}
    library = SentencePieceProcessor(model_proto=plain_model())
    assert len(found) == 6
    for i, text in [*enumerate(texts), (None, "a b")]:
        ids = np.frombuffer(found[i]["ids"], "<u4").tolist()
        assert ids == library.encode(text or "", add_bos=True, add_eos=True)
        assert len(found[i]["starts"]) == len(found[i]["ends"]) == len(ids)
        assert found[i]["decoded"] == (text or "")
    assert encode_texts(rows.limit(0), plain_model()).count() == 0
