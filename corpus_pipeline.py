"""From raw documents to token ids, in stages that are each written and read again.

Every stage takes the documents that the one before has kept and returns those
it keeps itself, with the same columns; the last adds the ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placestats.llm import jobs, toxicity
from placestats.llm.contamination import drop_benchmarks
from placestats.llm.near_copies import drop_near_copies
from placestats.llm.repeats import remove_repeats
from placestats.llm.tokens import encode_pieces
from placestats.session import scratch_path


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents rated less than one half toxic."""
    rated = toxicity.score(docs, jobs.toxicity_model(docs, folder))
    return rated.where("toxicity < 0.5").select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs, shingle=3, max_distance=3)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages of 35 or more words that occur elsewhere."""
    cut = remove_repeats(docs)
    return jobs.with_length(cut).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return drop_benchmarks(docs, jobs.read(spark, folder, "benchmark"))


def with_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their SentencePiece ids and the text these decode to."""
    return encode_pieces(docs, jobs.tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", without_toxic),
    ("near copies", without_near_copies),
    ("repeated passages", without_repeats),
    ("benchmarks", without_benchmarks),
    ("token ids", with_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = jobs.read(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"corpus-{number}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
