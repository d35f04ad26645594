"""Counts of long texts against the library, at many chunk sizes."""

from __future__ import annotations

import os
import random

from placestats.llm import counts, tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = ["a", "They're", "'ll", " ", "  ", "\n\n", "é", "中文", "!?", "123", "<|endoftext|>", "　", "word ", " next "]


def test_chunked_count_equals_whole():
    rng = random.Random(2)
    tokenizer, whole = counts._with_offsets(PATH), tokens.byte_tokenizer(PATH)
    for _ in range(400):
        text = "".join(rng.choice(PARTS) for _ in range(rng.randrange(150))) + rng.choice(["", "b" * 200, " " * 90])
        expected = len(whole.encode(text, add_special_tokens=False))
        for chunk, overlap in ((20, 3), (50, 16), (97, 30)):
            assert counts.count_long(tokenizer, text, chunk, overlap) == expected, (text, chunk)


def test_table(spark):
    texts = [None, "", "a word", "x" * 70_000, "It's long. " * 9_000, " \n" * 40_000]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "row int, text string, n_tokens string")
    got = {r.row: r.n_tokens for r in counts.count_tokens(docs, PATH).collect()}
    whole = tokens.byte_tokenizer(PATH)
    assert got == {i: len(whole.encode(t or "", add_special_tokens=False)) for i, t in enumerate(texts)}
    assert counts.count_tokens(docs.limit(0), PATH).count() == 0
