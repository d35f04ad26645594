"""Round trip of token ids through plane files."""

from __future__ import annotations

import os

import numpy as np
import pytest

from placestats.llm import id_files, tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("bits", [False, True])
def test_planes_round_trip(bits):
    rng = np.random.default_rng(1)
    for count in (1, 2, 7, 8, 9, 5000):
        ids = rng.integers(0, 2**32, count, dtype=np.uint32)
        assert (id_files.from_planes(id_files.to_planes(ids, bits), count) == ids).all()


@pytest.mark.parametrize("bits", [False, True])
def test_files_keep_order_and_ids(spark, scratch, bits):
    texts = [None, "", "one", "two words", "long text " * 20_000, "two words"]
    rows = [((i * 7) % 5 - 2, t) for i, t in enumerate(texts * 4)] + [(None, "no id")]
    docs = spark.createDataFrame(rows, "start long, text string").repartition(3)
    out = str(scratch / "ids")
    id_files.write_ids(docs, out, PATH, id="start", bits=bits)
    got = sorted(id_files.read_ids(spark, out).collect(), key=lambda r: r.start)
    whole, start = tokens.byte_tokenizer(PATH), 0
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    assert len(got) == len(rows)
    for (key, text), r in zip(expected, got):
        ids = whole.encode(text or "", add_special_tokens=False).ids + [2]
        assert (r.id, r.start, np.frombuffer(r.ids, "<u4").tolist()) == (key, start, ids)
        start += len(ids)


def test_empty_table(spark, scratch):
    out = str(scratch / "none")
    id_files.write_ids(spark.createDataFrame([], "doc_id long, text string"), out, PATH)
    assert id_files.read_ids(spark, out).count() == 0
