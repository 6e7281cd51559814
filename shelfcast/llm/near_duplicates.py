"""Near-duplicate documents: SuperMinHash signatures, banding, verification, grouping."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import small_batches
from shelfcast.llm.components import connected_components
from shelfcast.llm.landing import landed
from shelfcast.llm.shingles import mix, shingle_set

BANDS = 24
BAND_ROWS = 4
# Shingles that one verification task holds at most (8 bytes each), but for a single pair of documents.
CELL_SHINGLES = 2_000_000

_STEP = np.uint64(0x9E3779B97F4A7C15)


def superminhash(elements: np.ndarray, registers: int) -> np.ndarray:
    """SuperMinHash signature of a set of 64-bit hashes.

    Every element visits all registers in a random order of its own and offers its
    ``j``-th register a value in [j, j+1); a register keeps the smallest. The ranks of one
    element are correlated across registers, which lowers the variance of the similarity
    estimate below that of independent hashes. Once every register holds less than the
    next step could offer, the rest of the steps is skipped, so a text of ordinary length
    takes two or three.
    """
    signature = np.full(registers, np.inf)
    if not elements.size:
        return signature
    rows, order, state = np.arange(elements.size), None, elements
    for step in range(registers):
        state = mix(state + _STEP)
        value = step + (state >> np.uint64(32)).astype(np.float64) / 2.0 ** 32
        swap = step + ((state & np.uint64(0xFFFFFFFF)) % np.uint64(registers - step)).astype(np.int64)
        # One row of `order` per element: the registers it has yet to visit, from `step` on.
        chosen = swap if order is None else order[rows, swap]
        np.minimum.at(signature, chosen, value)
        if signature.max() < step + 1:
            break
        if order is None:
            order = np.tile(np.arange(registers, dtype=np.int32), (elements.size, 1))
        order[rows, swap] = order[:, step]
    return signature


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per band of equally many registers."""
    parts = signature.view(np.uint64).reshape(bands, -1)
    keys = np.arange(1, bands + 1, dtype=np.uint64) * _STEP
    for k in range(parts.shape[1]):
        keys = mix(keys + parts[:, k] * _STEP)
    return keys.view(np.int64)


def _sign(shingle_words: int, bands: int, band_rows: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, keys = [], [], []
            for text in batch.column("text"):
                found = shingle_set(text.as_py(), shingle_words)
                sizes.append(found.size)
                names.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                keys.append(band_keys(superminhash(found, bands * band_rows), bands) if found.size else [])
            yield pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()),
                                   pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_id", "bands"])
    return sign


def _shingled(shingle_words: int):
    """Shingle sets of the documents that stand for theirs; other texts under the same id are left out."""
    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, sets = [], []
            for at, (text, name) in enumerate(zip(batch.column("text"), batch.column("set_id"))):
                found = shingle_set(text.as_py(), shingle_words).tobytes()
                if hashlib.blake2b(found, digest_size=16).digest() == name.as_py():
                    keep.append(at)
                    sets.append(found)
            kept = batch.take(pa.array(keep, pa.int64()))
            yield pa.record_batch([kept.column(n) for n in ("node", "component", "blocks", "bands")]
                                  + [pa.array(sets, pa.binary())], ["node", "component", "blocks", "bands", "shingles"])
    return shingled


def spanning_links(sets: list[np.ndarray], bands: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Enough links to connect whatever all links between ``sets`` connect.

    Two sets are linked when they share a band key and at least ``percent`` hundredths of
    their union. A set once reached is not compared again, so a group of copies takes one
    pass, and only sets apart from each other are compared one by one.
    """
    sizes = np.array([s.size for s in sets])
    waiting = np.arange(len(sets))
    links = []
    while waiting.size:
        frontier, waiting = [waiting[0]], waiting[1:]
        while frontier and waiting.size:
            at = frontier.pop()
            near = waiting[(bands[waiting] == bands[at]).any(axis=1)]
            near = near[100 * np.minimum(sizes[near], sizes[at]) >= percent * np.maximum(sizes[near], sizes[at])]
            if not near.size:
                continue
            own, flat = sets[at], np.concatenate([sets[k] for k in near])
            place = np.minimum(np.searchsorted(own, flat), own.size - 1)
            starts = np.cumsum(sizes[near]) - sizes[near]
            shared = np.add.reduceat((own[place] == flat).astype(np.int64), starts)
            near = near[100 * shared >= percent * (sizes[near] + sizes[at] - shared)]
            links += [(int(at), int(k)) for k in near]
            frontier += list(near)
            waiting = np.setdiff1d(waiting, near, assume_unique=True)
    return links


def _verify(percent: int):
    """Links within each run of rows with the same cell; the rows come sorted by cell."""
    def linked(nodes: list, sets: list, bands: list) -> pa.RecordBatch:
        found = spanning_links([np.frombuffer(s, np.uint64) for s in sets], np.array(bands), percent)
        return pa.record_batch([pa.array([nodes[a] for a, _ in found], pa.int64()),
                                pa.array([nodes[b] for _, b in found], pa.int64())], ["a", "b"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, nodes, sets, bands = None, [], [], []
        for batch in batches:
            for row in zip(*(batch.column(n) for n in ("component", "i", "j", "node", "shingles", "bands"))):
                *here, node, shingles, keys = (value.as_py() for value in row)
                if here != cell:
                    if len(nodes) > 1:
                        yield linked(nodes, sets, bands)
                    cell, nodes, sets, bands = here, [], [], []
                nodes.append(node)
                sets.append(shingles)
                bands.append(keys)
        if len(nodes) > 1:
            yield linked(nodes, sets, bands)
    return verify


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 5, percent: int = 80, bands: int = BANDS,
                          band_rows: int = BAND_ROWS, cell_shingles: int = CELL_SHINGLES) -> DataFrame:
    """Group the documents whose sets of word shingles overlap by ``percent`` hundredths or more.

    Reads ``doc_id`` and ``text``. Returns one row per document: ``doc_id``, ``n_shingles``
    (size of its set), ``component_id`` (smallest doc_id in its group, itself included) and
    ``kept`` (whether it is that document). Null texts and texts without words have no
    shingles and group with nothing; a text shorter than a shingle is one shingle. Repeated
    rows give repeated results. A row without doc_id cannot name a group; it is not kept
    when a numbered document has its text or a near copy of it, and kept otherwise.

    Documents with equal sets become one node first, however many they are. Nodes that share
    a band key form coarse groups; inside them the links are confirmed on the full sets. A
    coarse group too large for one task is dealt into blocks, and every pair of blocks is
    compared in a task of its own, so no link is lost and no task grows with the group.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = landed(texts.transform(small_batches).mapInArrow(_sign(shingle_words, bands, band_rows),
                                     "doc_id long, n_shingles long, set_id binary, bands array<long>"), "signatures")
    sets = landed(signed.where("n_shingles > 0 and doc_id is not null").groupBy("set_id")
                  .agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"),
                       F.first("bands").alias("bands")), "sets")

    keyed = sets.select("node", F.posexplode("bands").alias("band", "key"))
    shared = (keyed.groupBy("band", "key").agg(F.min("node").alias("hub"), F.max("node").alias("last"))
              .where("hub < last").drop("last"))
    coarse = connected_components(keyed.join(shared, ["band", "key"]).where("node <> hub")
                                  .select(F.col("node").alias("a"), F.col("hub").alias("b")))

    members = coarse.join(sets, "node")
    load = members.groupBy("component").agg(F.ceil(2 * F.sum("n_shingles") / cell_shingles).alias("blocks"))
    to_compare = members.join(load, "component").select("node", "component", "blocks", "set_id", "bands")
    block = F.pmod(F.xxhash64("node"), "blocks")
    cells = (texts.join(to_compare, texts.doc_id == to_compare.node)
             .select("node", "component", "blocks", "set_id", "bands", "text")
             .transform(small_batches).mapInArrow(_shingled(shingle_words),
                         "node long, component long, blocks long, bands array<long>, shingles binary")
             .withColumn("own", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .where("blocks = 1 or own <> other")
             .withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")})
             .select("component", "i", "j", "node", "shingles", "bands"))
    links = (cells.repartition("component", "i", "j").sortWithinPartitions("component", "i", "j")
             .transform(small_batches).mapInArrow(_verify(percent), "a long, b long"))
    groups = connected_components(links)

    named = sets.join(groups, "node", "left").select("set_id", F.coalesce("component", "node").alias("component_id"))
    return (signed.join(named, "set_id", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull())))


def without_near_duplicates(documents: DataFrame, **settings) -> DataFrame:
    """Keep one document of each group, with all its columns; see :func:`near_duplicate_groups`."""
    groups = near_duplicate_groups(documents, **settings)
    dropped = groups.where("not kept").select(F.col("doc_id").alias("dropped_id")).distinct()
    return documents.join(dropped, documents["doc_id"].eqNullSafe(dropped["dropped_id"]), "left_anti")
