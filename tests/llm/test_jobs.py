"""Jobs over the small tables against plain Python and the tokenizers' libraries."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from placestats.llm import jobs


@pytest.fixture(scope="module")
def texts(spark, data_dir):
    rows = jobs.read(spark, str(data_dir / "sf0.001"), "documents").select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in sorted(rows)}


def result(spark, data_dir, job):
    rows = job(spark, str(data_dir / "sf0.001")).collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    return found


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def test_texts_without_repeats(spark, data_dir, texts):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t) for i, t in texts.items()}
    windows = Counter(tuple(w[a: a + 35]) for w in words.values() for a in range(len(w) - 34))
    found = result(spark, data_dir, jobs.texts_without_repeats)
    for i, w in words.items():
        gone = {b for a in range(len(w) - 34) if windows[tuple(w[a: a + 35])] > 1 for b in range(a, a + 35)}
        kept = " ".join(x for a, x in enumerate(w) if a not in gone)
        assert (found[i].n_words, found[i].n_removed, found[i].kept_sha256) == (len(w), len(gone), sha(kept))


def test_token_jobs(spark, data_dir, texts):
    folder = os.environ["TOKENIZER_DIR"]
    whole = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    pieces = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    counts = result(spark, data_dir, jobs.document_token_counts)
    stored = result(spark, data_dir, jobs.stored_token_ids)
    encoded = result(spark, data_dir, jobs.document_pieces)
    start = 0
    for i, text in texts.items():
        ids = whole.encode(text, add_special_tokens=False).ids
        assert (counts[i].n_bytes, counts[i].n_tokens, counts[i].over_limit) == (len(text.encode()), len(ids), len(ids) > 1024)
        crc = zlib.crc32(np.array([*ids, 2], "<u4").tobytes())
        assert (stored[i].start, stored[i].n_tokens, stored[i].ids_crc32) == (start, len(ids) + 1, crc)
        start += len(ids) + 1
        ids = pieces.encode(text, add_bos=True, add_eos=True)
        assert (encoded[i].n_tokens, encoded[i].ids_sha256, encoded[i].decoded_sha256) == (
            len(ids), sha(np.array(ids, "<u4").tobytes()), sha(pieces.decode(ids)))


def test_other_jobs_have_a_row_per_document(spark, data_dir, texts):
    for job in (jobs.near_duplicate_groups, jobs.document_quality, jobs.toxic_documents, jobs.document_licences):
        assert set(result(spark, data_dir, job)) == set(texts)
    held = {r.doc_id: r.held_out for r in jobs.toxic_documents(spark, str(data_dir / "sf0.001")).collect()}
    assert all(h == (zlib.crc32(str(i).encode()) % 5 == 0) for i, h in held.items())
