"""Token counts, with very long texts encoded in overlapping chunks.

Encoding a huge text at once needs many times its size in memory.  It is
instead encoded chunk by chunk, each chunk starting inside the one before.
The tokenizer splits text into words from left to right, so once both chunks
start a word at the same place they agree from there on; the counts are joined
at such a place.  Without one the overlap is doubled, back to the last place
that is certain.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placestats.llm.tokens import byte_tokenizer, encode_bytes
from placestats.llm.words import slices

# Characters per chunk, and of overlap at first.
CHUNK, OVERLAP = 1 << 15, 256


def _word_starts(tokenizer, text: str) -> tuple[np.ndarray, np.ndarray]:
    """Tokens that start a word, and the characters at which they do."""
    encoding = tokenizer.encode(text, add_special_tokens=False)
    words = np.array(encoding.word_ids)
    tokens = np.flatnonzero(np.append(True, words[1:] != words[:-1])) if len(words) else words
    offsets = encoding.offsets
    return np.append(tokens, len(words)).astype(int), np.array([offsets[i][0] for i in tokens], int)


def count_long(tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """The number of tokens of ``text``, of which a chunk at a time is encoded.

    ``tokenizer`` must report untrimmed offsets (see :func:`_with_offsets`)."""
    # A chunk's end may cut a contraction or a special string in two.
    unsure = max([4, *(len(t.content) for t in tokenizer.get_added_tokens_decoder().values())])
    total, start, end = 0, 0, min(chunk, len(text))
    tokens, at = _word_starts(tokenizer, text[:end])
    while end < len(text):
        back, further = overlap, min(end + chunk, len(text))
        while True:
            left = max(end - back, start)
            new_tokens, new_at = _word_starts(tokenizer, text[left:further])
            common = np.intersect1d(at[at <= end - unsure], new_at + left)
            if len(common) or left == start:
                break
            back *= 2
        joint = common[0] if len(common) else start
        total += tokens[np.searchsorted(at, joint)] - tokens[0]
        here = np.searchsorted(new_at + left, joint)
        tokens, at, start, end = new_tokens[here:], new_at[here:] + left, joint, further
    return int(total + tokens[-1] - tokens[0])


def _with_offsets(path: str):
    from tokenizers import Tokenizer, processors

    tokenizer = Tokenizer.from_file(path)
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    return tokenizer


def _count(path: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        byte_tokenizer(path)
        exact = _with_offsets(path)
        for batch in slices(batches, "text"):
            texts = pc.fill_null(batch.column("text"), "")
            long = pc.greater(pc.utf8_length(texts), CHUNK)
            _, at = encode_bytes(pc.if_else(long, "", texts), path)
            counts = np.diff(at)
            for i in np.flatnonzero(long.to_numpy(zero_copy_only=False)):
                counts[i] = count_long(exact, texts[i].as_py())
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(counts)], ["row", "n_tokens"])

    return run


def count_tokens(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """``docs`` without its text but with ``n_tokens``, the text's tokens.

    ``path`` names a byte-level tokenizers file that every executor can read.
    No tokens are added; special strings in a text count as in the library.  Null and
    empty texts have none.  A column named n_tokens is replaced.
    """
    docs = docs.drop("n_tokens")
    rows = docs.select(F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in docs.columns if c != text]).alias("row"),
                       F.col(text).alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    done = rows.mapInArrow(_count(path), f"row {kind}, n_tokens long")
    return done.select(*[F.col(f"row.`{c}`") for c in docs.columns if c != text], "n_tokens")
