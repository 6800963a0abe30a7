"""Corpus preparation: from raw documents to packed training sequences.

``run`` applies the stages in order. Each takes the documents that the stage
before it kept, writes its own as Parquet, and the next one reads them back.

Documents with a NULL or empty text pass every stage and end as a piece with the
end mark alone. Every stage keeps rows without a doc_id, and all further columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.leaks import without_leaks
from storelens.llm.nearcopies import near_copies
from storelens.llm.packing import pack_documents
from storelens.llm.queries import THRESHOLD, tokenizer_file
from storelens.llm.repeats import without_repeats
from storelens.llm.texts import bounded
from storelens.llm.toxicity import toxicity_scorer
from storelens.session import checkpoint_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones, does not take for toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    return docs.where(toxicity_scorer(docs, labels) < THRESHOLD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest doc_id."""
    copies = near_copies(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(bounded(copies), "doc_id", "left_anti").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 50 or more words that an earlier one holds.

    ``n_chars``, if there is such a column, is kept up to date. Exact copies stay as
    empty texts; the stage before has left none.
    """
    kept = without_repeats(docs)
    if "n_chars" in docs.columns:
        length = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
        kept = kept.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return kept.select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no passage of the benchmark."""
    return without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of at most 2048 tokens, as pieces of documents."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = checkpoint_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
