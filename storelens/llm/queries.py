"""Corpus jobs over the tables of a data folder, with production parameters.

Each takes ``(spark, data_dir)`` and covers the whole table it names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.bytepairs import decode_ids, encode_texts, read_ranks
from storelens.llm.language import language_scorer
from storelens.llm.leaks import benchmark_matches
from storelens.llm.nearcopies import near_copies
from storelens.llm.neighbours import nearest_neighbours
from storelens.llm.packing import pack_documents
from storelens.llm.quality import quality_scorer
from storelens.llm.repeats import without_repeats
from storelens.llm.shards import balanced_shards
from storelens.llm.texts import in_fold
from storelens.llm.tokens import piece_scores, token_counts
from storelens.llm.toxicity import toxicity_scorer

#: From this score on a text counts as the positive class.
THRESHOLD = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _scored(documents: DataFrame, score: Column, held_out: Column) -> DataFrame:
    rows = documents.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return rows.withColumn("predicted", F.when(F.col("score") >= THRESHOLD, 1).otherwise(0))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the documents is held out from learning."""
    documents, held_out = _table(spark, data_dir, "documents"), in_fold(F.col("doc_id"), 5, 0)
    labels = _table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return _scored(documents, quality_scorer(documents.where(~held_out), labels.where(~held_out)), held_out)


def text_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the documents is held out from learning."""
    documents, held_out = _table(spark, data_dir, "documents"), in_fold(F.col("doc_id"), 4, 2)
    labels = _table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    return _scored(documents, toxicity_scorer(documents.where(~held_out), labels.where(~held_out)), held_out)


def text_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from learning."""
    documents, held_out = _table(spark, data_dir, "documents"), in_fold(F.col("doc_id"), 4, 2)
    found = documents.select("doc_id", held_out.alias("held_out"), language_scorer(documents.where(~held_out)).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that repeat ten or more consecutive words of a benchmark item."""
    found = benchmark_matches(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes, equal texts together."""
    rows = balanced_shards(_table(spark, data_dir, "documents"), shards=16)
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def token_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of 2048 tokens."""
    pieces = pack_documents(_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Characters and unigram tokens of every document."""
    return token_counts(_table(spark, data_dir, "documents"), piece_scores(tokenizer_file("piece_bpe_32k.model")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document keeps when passages of 50 words that an earlier one holds are removed."""
    rows = without_repeats(_table(spark, data_dir, "documents"), window=50)
    # ASCII white space: code points 9 to 13 and 32.
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    n_kept = F.when(kept == "", 0).otherwise(F.length(kept) - F.length(F.replace(kept, F.lit(" "), F.lit(""))) + 1)
    return rows.select("doc_id", (n_kept + F.col("n_removed")).cast("long").alias("n_words"), "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth vector."""
    return nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, count=20)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word runs are at least 80 per cent alike."""
    return near_copies(_table(spark, data_dir, "documents"), size=4, percent=80)


def byte_level_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the byte-level token ids of every document and of the bytes that they decode to."""
    ranks = read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    rows = decode_ids(encode_texts(_table(spark, data_dir, "documents"), ranks), ranks)
    n_tokens = (F.length("ids") / 4).cast("long").alias("n_tokens")
    return rows.select("doc_id", n_tokens, F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
