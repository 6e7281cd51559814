"""Spelling variants: words of a collection that lie one edit apart, grouped under the common form."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.landing import landed

LEAST_LENGTH, LEAST_COUNT = 7, 2
# A form occurs at least this many times as often as its variant.
DOMINANCE = 10
# Words on each side of one tile, and the bytes that one comparison inside it may take.
TILE_WORDS, TILE_BYTES = 1_000, 4 << 20
# Distinct words that a task holds before it passes them on.
HELD_WORDS = 200_000

# Latin letters up to U+00FF, and the two signs between them.
_RUN = re.compile("[A-Za-zÀ-ÿ]{%d,}" % LEAST_LENGTH)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts per task: a word that fills a third of all texts leaves each task in a few rows."""
    held: Counter = Counter()

    def passed_on() -> pa.RecordBatch:
        batch = pa.record_batch([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])
        held.clear()
        return batch

    for batch in batches:
        for text in batch.column("text"):
            # Lower-casing bytes changes A-Z alone.
            held.update(_RUN.findall((text.as_py() or b"").lower().decode("utf-8", "replace")))
            if len(held) > HELD_WORDS:
                yield passed_on()
    yield passed_on()


def count_words(documents: DataFrame) -> DataFrame:
    """All runs of at least seven Latin letters that occur twice or more in ``text``: ``word``, ``n``; A-Z lower-cased."""
    return (documents.select(F.col("text").cast("string").cast("binary").alias("text"))
            .mapInArrow(_count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT))


def _matrix(words: list[bytes], width: int, right: bool) -> np.ndarray:
    """Words as rows of code points, filled up with zeros behind, or before them and turned round."""
    filled = b"".join(word.rjust(width, b"\0") if right else word.ljust(width, b"\0") for word in words)
    return np.frombuffer(filled, np.uint8).reshape(len(words), width)[:, ::-1 if right else 1]


def one_edit_apart(a: list[bytes], b: list[bytes], longer: int, side: str) -> np.ndarray:
    """Compare every word of ``a`` with every word of ``b``: which are one edit apart?

    They are when common prefix and suffix together reach the longer word's length minus one.
    Only pairs whose longer word has ``longer`` letters count. One of the two ends then covers half of
    it, so a pair meets under its first half or its last half; one that shares both is left to the first.
    """
    width = max(map(len, a + b))
    left, right = ((_matrix(a, width, way), _matrix(b, width, way)) for way in (False, True))
    lengths = [*map(len, a)], [*map(len, b)]
    near = np.maximum.outer(*lengths) == longer
    strip = max(1, TILE_BYTES // (width * len(b)))
    for k in range(0, len(a), strip):
        # The first difference; equal words have none and give 0.
        prefix, suffix = ((x[k:k + strip, None] != y[None]).argmax(axis=2) for x, y in (left, right))
        near[k:k + strip] &= prefix + suffix >= longer - 1
        if side == "last":
            near[k:k + strip] &= prefix < longer // 2
    return near


def tile_neighbours(entries: list[tuple], longer: int, side: str, i: int, j: int) -> Iterator[tuple]:
    """For one pair of blocks: each word's number of neighbours in the other block, and the most frequent one.

    ``entries`` holds (minus the count, word, block), so that in their order the preferred form comes first.
    """
    entries.sort()
    a, b = ([entry for entry in entries if entry[2] == block] for block in (i, j))
    if not a or not b:
        return
    near = one_edit_apart([word for _, word, _ in a], [word for _, word, _ in b], longer, side)
    for hits, own, other in ((near, a, b), (near.T, b, a))[:1 if i == j else 2]:
        counts, first = hits.sum(axis=1), hits.argmax(axis=1)
        for k in np.flatnonzero(counts).tolist():
            minus_n, form, _ = other[first[k]]
            yield own[k][1].decode("latin-1"), int(counts[k]), form.decode("latin-1"), -minus_n


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by tile; one tile is held at a time."""
    tile, entries = None, []
    for batch in batches:
        found: list[tuple] = []
        for *here, word, n, block in zip(*(column.to_pylist() for column in batch.columns)):
            if here != tile:
                if len(entries) > 1:
                    found += tile_neighbours(entries, *tile[1:])
                tile, entries = here, []
            entries.append((-n, word.encode("latin-1"), block))
        yield _neighbour_batch(found)
    if len(entries) > 1:
        yield _neighbour_batch([*tile_neighbours(entries, *tile[1:])])


def _neighbour_batch(found: list[tuple]) -> pa.RecordBatch:
    types = (pa.string(), pa.int64(), pa.string(), pa.int64())
    return pa.record_batch([pa.array(column, kind) for column, kind in zip(list(zip(*found)) or [()] * 4, types)],
                           ["word", "n_near", "form", "form_n"])


def word_neighbours(words: DataFrame, tile_words: int = TILE_WORDS) -> DataFrame:
    """Per word with neighbours one edit away: how many, and the most frequent (ties: the smallest in code-point order).

    Every word is dealt out under its first half and its last half, for pairs in which it is the longer
    word or one letter shorter. Words that meet are compared as dense blocks; a meeting of over
    ``tile_words`` words is cut into blocks, and every pair of blocks is a tile of its own.
    """
    longer = F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("longer")
    side = F.explode(F.array(F.lit("first"), F.lit("last"))).alias("side")
    half = F.when(F.col("side") == "first", F.expr("left(word, longer div 2)")).otherwise(F.expr("right(word, longer div 2)"))
    dealt = words.select("word", "n", longer).select("*", side).withColumn("half", half)
    keys = ["half", "longer", "side"]
    meetings = (dealt.groupBy(*keys).agg(F.count("*").alias("size")).where("size > 1")
                .select(*keys, F.ceil(F.col("size") / tile_words).alias("blocks")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    tiles = (dealt.join(meetings, keys).withColumn("block", F.pmod(F.xxhash64("word"), "blocks")).withColumn("other", other)
             .select(*keys, F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "word", "n", "block"))
    tile = [*keys, "i", "j"]
    return (tiles.repartition(*tile).sortWithinPartitions(*tile)
            .mapInArrow(_compare, "word string, n_near long, form string, form_n long")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("minus_n"), "form")).alias("best"))
            .select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.minus_n")).alias("form_n")))


def group_spellings(documents: DataFrame, tile_words: int = TILE_WORDS, dominance: int = DOMINANCE) -> DataFrame:
    """Group the spelling variants of all words of at least seven letters that occur twice or more in ``text``.

    One row per word: ``word``; ``form``, its most frequent neighbour one edit away, if that is at least
    ``dominance`` times as frequent (else null); ``root``, where forms lead in the end (the word itself if it has no form);
    ``n`` occurrences; ``n_near`` neighbours; ``form_n``, occurrences of the form. Counts rise by ``dominance``
    from form to form, so chains are short and have no rings.

    Words are runs of Latin letters up to U+00FF with A-Z lower-cased. Null and empty texts have none,
    repeated rows count each time, and an empty table gives an empty result. Other columns are ignored.
    """
    words = landed(count_words(documents), "words")
    dominant = F.col("form_n") >= dominance * F.col("n")
    found = landed(words.join(word_neighbours(words, tile_words), "word", "left")
                   .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                           F.when(dominant, F.col("form")).alias("form"), F.when(dominant, F.col("form_n")).alias("form_n")),
                   "spellings")
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each turn doubles the number of forms that a root has followed
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            break
        roots = landed(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return (found.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
