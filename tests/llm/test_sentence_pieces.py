"""Sentence pieces against the public library, on invented texts."""

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from dimflow.llm import sentence_pieces
from dimflow.llm.sentence_pieces import PieceCoder, decode, encode, read_model

SCHEMA = "doc_id bigint, text string, decoded string, piece_ids string"


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


def texts():
    pick = random.Random(1)
    signs = "abcdeth  intosr\n\t.,'0123éñ日▁ -=²_<>/"
    drawn = ["".join(pick.choices(signs, k=pick.randint(1, 70))) for _ in range(3000)]
    blanks = [" " * k + end for k in (1, 2, 14, 15, 16, 17, 31, 5000) for end in ("", "x", "1", "\n")]
    long = ["a" * 9000, "".join(pick.choices("etaoinshr", k=9000)), "".join(pick.choices("etaoin shr.,", k=300_000))]
    return ["", "▁x ▁▁", "\0", "<s> </s> <0x0A> <unk>", "ｆｕｌｌ ﬁ é \U0001F600", "a b​﻿", *blanks, *long, *drawn]


def test_encoding_and_decoding_equal_the_library(spark, path, library, monkeypatch):
    monkeypatch.setattr(sentence_pieces, "CACHE_BYTES", 20_000)
    own = texts()
    rows = [(i, t, "x", "y") for i, t in enumerate(own)] + [(1, "▁x ▁▁", "x", "y")]
    docs = spark.createDataFrame([*rows, (-1, None, None, None)], SCHEMA)
    model = read_model(path)
    found = encode(docs, model, with_decoded=True).collect()
    assert len(found) == len(rows) + 1
    for row in found:
        expected = library.encode(own[row.doc_id] if row.doc_id >= 0 else "", add_eos=True)
        assert row.piece_ids == expected and row.decoded == library.decode(expected)
    again = decode(encode(docs, model), model).collect()
    assert sorted((r.doc_id, r.decoded) for r in again) == sorted((r.doc_id, r.decoded) for r in found)


def test_any_ids_decode_as_in_the_library(path, library):
    coder, pick = PieceCoder(read_model(path)), random.Random(2)
    for _ in range(3000):
        ids = [pick.choice([pick.randrange(259, 32_000), 0, 28_705]) for _ in range(pick.randint(0, 6))]
        ids += [pick.randrange(3, 259) for _ in range(pick.randint(0, 4))]
        assert coder.decode(np.array(ids, "<i4").tobytes()) == library.decode(ids)


def test_no_rows_give_no_result(spark, path):
    assert encode(spark.createDataFrame([], SCHEMA), read_model(path), with_decoded=True).collect() == []
