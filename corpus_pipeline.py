"""From raw documents to token ids: filter, remove repeats and leaks, encode.

Run it with ``run(spark, tables_dir)``; the folder holds the Parquet tables ``documents``,
``labels`` and ``benchmark``, and TOKENIZER_DIR names the folder of vocabulary files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import jobs
from shelfcast.llm.chunked_bpe import encode_documents
from shelfcast.llm.decontamination import without_benchmark_text
from shelfcast.llm.landing import landed
from shelfcast.llm.line_dedup import without_repeated_lines
from shelfcast.llm.near_duplicates import without_near_duplicates
from shelfcast.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents with toxic passages."""
    return without_toxic(docs, jobs.training_labels(spark, tables_dir))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Delete passages that occur earlier in the collection, and documents left without text by that."""
    kept = without_repeated_lines(docs).where((F.col("deleted_lines") == 0) | (F.trim("text") != ""))
    length = F.when(F.col("deleted_lines") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return kept.withColumn("n_chars", length).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 hundredths of its five-word shingles."""
    return without_near_duplicates(docs, shingle_words=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold text of the benchmark."""
    return without_benchmark_text(docs, jobs.table(spark, tables_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode what is left: ``doc_id`` and ``ids``."""
    return encode_documents(docs, jobs.tokenizer_file(jobs.BYTE_MODEL))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_passages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is landed and read by the next."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = landed(stage(spark, docs, sf_dir), name)
    return docs
