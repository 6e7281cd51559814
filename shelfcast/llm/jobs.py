"""Text-preparation jobs over the tables of one folder.

Each job has the signature ``job(spark, tables_dir) -> DataFrame``. The jobs that encode texts
read their vocabulary files from the folder in the environment variable TOKENIZER_DIR, or from
``tokenizers``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.chunked_bpe import encoding_round_trip
from shelfcast.llm.decontamination import benchmark_overlap
from shelfcast.llm.encoding import model_text
from shelfcast.llm.fertility import judge_quality
from shelfcast.llm.html_text import extract_main_text
from shelfcast.llm.line_dedup import without_repeated_lines
from shelfcast.llm.near_duplicates import near_duplicate_groups
from shelfcast.llm.nearest import nearest_vectors
from shelfcast.llm.token_counts import section_token_counts
from shelfcast.llm.token_table import read_token_table, token_checksums, write_token_table
from shelfcast.llm.toxicity import REJECT, fit_toxicity, score_toxicity
from shelfcast.llm.url_rules import judge_urls
from shelfcast.session import checkpoint_dir

WORD_MODEL, BYTE_MODEL, PIECE_MODEL = "word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, tokenizers: str | None = None) -> str:
    """The content of a vocabulary file."""
    return model_text(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name))


def held_out(doc_id: Column) -> Column:
    """A fixed third of all documents, whose labels no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))


def document_token_table(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as token ids in ORC, read them back and checksum the ids."""
    path = f"{checkpoint_dir(spark)}/token-table-{uuid.uuid4().hex}"
    write_token_table(table(spark, tables_dir, "documents"), path, tokenizer_file(WORD_MODEL, tokenizers), end_id=2)
    return token_checksums(read_token_table(spark, path))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete passages of 50 words or more that occur earlier in the collection."""
    return (without_repeated_lines(table(spark, tables_dir, "documents").select("doc_id", "text"))
            .select("doc_id", "text", F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"), "deleted_lines"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decide by URL which pages may enter the collection."""
    return judge_urls(table(spark, tables_dir, "pages"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all others."""
    return nearest_vectors(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def line_token_counts(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Count the tokens of every line of every document."""
    return section_token_counts(table(spark, tables_dir, "documents"), tokenizer_file(BYTE_MODEL, tokenizers))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity, with a lexicon learnt from two thirds of the labels."""
    documents = table(spark, tables_dir, "documents")
    scores = score_toxicity(documents, fit_toxicity(documents, training_labels(spark, tables_dir)))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= REJECT).cast("int").alias("predicted"), "n_passages")


def document_encoding_round_trip(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode every document with the byte-level vocabulary, and hash both results."""
    return encoding_round_trip(table(spark, tables_dir, "documents"), tokenizer_file(BYTE_MODEL, tokenizers))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(table(spark, tables_dir, "pages"))


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is text of the benchmark."""
    return (benchmark_overlap(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
            .drop("text_key"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the documents whose three-word shingles overlap by 85 hundredths or more."""
    return near_duplicate_groups(table(spark, tables_dir, "documents"), shingle_words=3, percent=85)


def text_quality(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Decide for every document whether it reads like its language."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], PIECE_MODEL), "rb") as file:
        verdicts = judge_quality(table(spark, tables_dir, "documents"), file.read())
    return verdicts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                           "kept", "reason", "n_tokens", "chars_per_token", "byte_share", "token_bits")
