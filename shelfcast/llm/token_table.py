"""Documents as token ids in ORC: ordered, integer-coded, indexed by document id."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.batches import small_batches
from shelfcast.llm.encoding import word_encoder

# Stripes are the unit of parallel reads; inside them every 1,000 rows have an index entry and a Bloom filter.
STRIPE_BYTES, INDEX_ROWS = 16 << 20, 1_000
SCHEMA = "doc_id long, shard int, start_in_shard long, n_tokens long, ids array<int>"


def _encode(model: str, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, start, shard = word_encoder(model), 0, TaskContext.get().partitionId()
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            ids = [found + end for found in encoder.encode_column(batch.column("text"))]
            stops = np.cumsum([len(found) // 4 for found in ids], dtype=np.int64)
            sizes = np.diff(stops, prepend=0)
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], stops]), pa.int32()),
                                             pa.array(np.frombuffer(b"".join(ids), "<i4")))
            yield pa.record_batch([batch.column("doc_id"), pa.array([shard] * len(ids), pa.int32()),
                                   pa.array(start + stops - sizes), pa.array(sizes), lists],
                                  ["doc_id", "shard", "start_in_shard", "n_tokens", "ids"])
            start += int(stops[-1]) if len(ids) else 0
    return encode


def write_token_table(documents: DataFrame, path: str, model: str, end_id: int) -> None:
    """Encode every text and write the ids as ORC files below ``path``, in ascending doc_id order.

    Reads ``doc_id`` and ``text``; a null text counts as empty. ``model`` is the content of a
    tokenizer file; ``end_id`` is appended to every document. Each file holds a range of
    document ids, ordered, with its number ``shard`` and, per document, the count of ids
    before it in the file. Rows without doc_id come first; repeated ones lie side by side.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    (texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .transform(small_batches).mapInArrow(_encode(model, end_id), SCHEMA)
     .write.option("orc.stripe.size", STRIPE_BYTES).option("orc.row.index.stride", INDEX_ROWS)
     .option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", 0.01).orc(path))


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table back with ``start``, the number of ids of all documents before each."""
    table = spark.read.schema(SCHEMA).orc(path)
    # One row per file.
    sizes = table.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("shard", F.coalesce(before, F.lit(0)).alias("offset"))
    return (table.join(F.broadcast(offsets), "shard")
            .select("doc_id", (F.col("offset") + F.col("start_in_shard")).alias("start"), "n_tokens", "ids"))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("ids")
        values = ids.flatten().to_numpy(zero_copy_only=False).astype("<u4", copy=False)
        stops = np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False), dtype=np.int64)
        sums = [zlib.crc32(part.tobytes()) for part in np.split(values, stops[:-1])] if len(ids) else []
        yield pa.record_batch([batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"),
                               pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_checksums(table: DataFrame) -> DataFrame:
    """The CRC-32 of each document's ids as little-endian unsigned 32-bit numbers."""
    return table.transform(small_batches).mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
