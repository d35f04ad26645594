"""Ids and decoded texts against the tokenizers' own libraries."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from placestats.llm import tokens

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
PARTS = ["a", "The", "word", "'s", "'re", " ", " ", "  ", "\n", "\t", "\r\n", "\x0b", "\x1c", "\x85", "\xa0", " ",
         " ", "　", "﻿", "▁", "▁▁", "é", "à", "Å", "中文", "!?", "12", "<|endoftext|>", "<s>", "</s>", "<unk>",
         "<0x0A>", "😀", "\x00", "ﬁ", "ا", "​", ".", "~"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    made = ["".join(rng.choice(PARTS) for _ in range(rng.randrange(12))) for _ in range(6000)]
    return [None, "", " ", "  ", "\n", "\xa0 a", "é ", *made]


def test_byte_ids_equal_library(texts):
    ids, at = tokens.encode_bytes(pa.array(texts), BYTES)
    whole = tokens.byte_tokenizer(BYTES).encode_batch([t or "" for t in texts], add_special_tokens=False)
    for i, (text, expected) in enumerate(zip(texts, whole)):
        assert ids[at[i]: at[i + 1]].tolist() == expected.ids, repr(text)


def test_pieces_equal_library(spark, texts):
    model = SentencePieceProcessor(model_file=PIECES)
    docs = spark.createDataFrame(list(enumerate(texts)), "row int, text string")
    rows = tokens.encode_pieces(docs, PIECES).collect()
    assert len(rows) == len(texts)
    for r in rows:
        expected = model.encode(r.text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(r.ids, "<u4").tolist() == expected, repr(r.text)
        assert r.decoded == model.decode(expected), repr(r.text)
    assert tokens.encode_pieces(docs.limit(0), PIECES).count() == 0
