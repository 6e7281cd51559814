"""Token counts per section of a document, from one encoding of the whole text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import small_batches
from shelfcast.llm.encoding import token_bytes, word_encoder


def _count(model: str, crossing: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(model)
        widths = np.array([len(token) for token in token_bytes(model)])
        for batch in batches:
            for doc, text, ids in zip(batch.column("doc_id"), batch.column("text"), encoder.encode_column(batch.column("text"))):
                raw = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                breaks = np.flatnonzero(raw == 10) + 1
                starts = np.concatenate([[0], breaks])
                stops = np.cumsum(widths[np.frombuffer(ids, "<u4")])
                place = np.diff(stops, prepend=0)
                place = stops - place if crossing == "first" else stops - 1
                counts = np.bincount(np.searchsorted(starts, place, "right") - 1, minlength=starts.size)
                size = starts.size
                yield pa.record_batch(
                    [pa.array([doc.as_py()] * size, pa.int64()), pa.array(np.arange(size)), pa.array(starts),
                     pa.array(np.append(breaks, raw.size)), pa.array(counts)],
                    ["doc_id", "section", "start_byte", "stop_byte", "n_tokens"])
    return count


def section_token_counts(documents: DataFrame, model: str, crossing: str = "first") -> DataFrame:
    """Count the tokens of every line of every document.

    Reads ``doc_id`` and ``text``; ``model`` is the content of a byte-level tokenizer file. The
    text is encoded whole, so counts add up to the length of its real encoding. Returns
    ``doc_id``, ``section`` (from 0), its span of UTF-8 bytes, line break included, and
    ``n_tokens``. A token that crosses from one line into the next counts for the line of its
    ``first`` byte, or of its ``last``.

    A null or empty text is one empty section without tokens. Repeated rows give repeated results.
    """
    if crossing not in ("first", "last"):
        raise ValueError(f"crossing must be 'first' or 'last', not {crossing!r}")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.transform(small_batches).mapInArrow(_count(model, crossing),
                            "doc_id long, section long, start_byte long, stop_byte long, n_tokens long")
