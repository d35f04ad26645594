"""Jobs over the tables of a folder: (spark, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placestats.llm import attention, quality, toxicity
from placestats.llm.contamination import find_benchmarks
from placestats.llm.counts import count_tokens
from placestats.llm.id_files import read_ids, write_ids
from placestats.llm.licences import find_licences
from placestats.llm.near_copies import drop_near_copies, near_copies
from placestats.llm.repeats import remove_repeats
from placestats.llm.tokens import encode_pieces
from placestats.operators.joins import join_dimension
from placestats.session import scratch_path

BLANKS = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words lie in passages of 35 or more words that
    occur elsewhere, and a digest of the words that are left."""
    left = remove_repeats(read(spark, folder, "documents"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), BLANKS, " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its SimHash fingerprint over three-word shingles and the
    least document reachable over links of at most three differing bits."""
    marked = near_copies(read(spark, folder, "documents"), shingle=3, max_distance=3)
    return marked.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def held_out(folds: int = 5, fold: int = 0) -> Column:
    """One document in five (or ``folds``), by its id, on which no classifier is trained."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def toxicity_model(docs: DataFrame, folder: str) -> toxicity.Model:
    labels = read(docs.sparkSession, folder, "labels").where(~held_out()).select("doc_id", "toxic")
    return toxicity.train(join_dimension(docs.select("doc_id", "text"), labels, "doc_id"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the probability that it is toxic, learnt from labels of
    documents that are not held out, and its toxic passages."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, toxicity_model(docs, folder))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "passages")


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its size, its tokens and whether they exceed a window of 1024."""
    docs = read(spark, folder, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = count_tokens(docs, tokenizer_file("byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to files in the shared folder and read
    them back: per document, where its ids start, how many, and a checksum."""
    out = scratch_path(spark, "token-ids")
    write_ids(read(spark, folder, "documents"), out, tokenizer_file("byte_bpe_50k.json"))
    return read_ids(spark, out).select(
        F.col("id").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, digests of its SentencePiece ids and of their decoded text."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    done = encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"))
    return done.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_model(docs: DataFrame, folder: str) -> quality.Trees:
    """Trees fitted on a bounded sample of labelled documents not held out."""
    labels = read(docs.sparkSession, folder, "labels").where(~held_out() & F.col("quality").isNotNull())
    sample = labels.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(quality.SAMPLE)
    return quality.train(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its statistics and whether it is kept: not too short or
    repetitive, and good in the judgement of the trees."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    rated = quality.rate(docs, quality_model(docs, folder))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return rated.select("doc_id", *quality.COUNTS[:5], failed.alias("base_failed"),
                        (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality")


def rated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the probability that it is good, judged by the passages that
    a network trained on other documents pays attention to."""
    docs, apart = read(spark, folder, "documents").select("doc_id", "text"), held_out(4, 2)
    labels = read(spark, folder, "labels").where(~apart & F.col("quality").isNotNull())
    sample = labels.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(attention.SAMPLE)
    rated = attention.rate(docs, attention.train(docs.join(F.broadcast(sample), "doc_id")))
    return rated.select("doc_id", apart.alias("held_out"), F.col("quality").alias("score"),
                        (F.col("quality") >= 0.7).cast("int").alias("predicted"), "attention")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document contains, with its edits."""
    return find_benchmarks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the licences that its text states."""
    return find_licences(read(spark, folder, "documents").select("doc_id", "text"))


def with_length(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought in line with a changed text, if there."""
    if "n_chars" not in docs.columns:
        return docs
    kind = docs.schema["n_chars"].dataType
    return docs.withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast(kind))
