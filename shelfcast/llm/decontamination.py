"""Find benchmark text inside documents by winnowed word fingerprints, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.sizing import broadcast_if_small
from shelfcast.llm.landing import landed

# A window is a run of so many words. Its fingerprint is the smallest hash among the runs
# of GRAM words inside it, so equal windows always have equal fingerprints.
WINDOW = 10
GRAM = 5

# Words are runs of letters, digits and characters outside ASCII; this is what lies between.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS), "")


def _hashes(words: Column) -> Column:
    """One hash per word, equal for words that differ in case."""
    return F.transform(words, lambda word: F.xxhash64(F.lower(word)))


def _runs(name: str, length: int, combine) -> Column:
    """``combine`` over each run of ``length`` neighbours in the array column ``name``."""
    starts = F.slice(name, 1, F.greatest(F.size(name) - (length - 1), F.lit(0)))
    return F.transform(starts, lambda first, at: combine(first, *(F.get(name, at + k) for k in range(1, length))))


def _whole(first: Column, *rest: Column) -> Column:
    return F.xxhash64(F.lit(len(rest) + 1), first, *rest)


def _fingerprinted(hashed: DataFrame, short: list[int]) -> DataFrame:
    """Replace the column ``hashes`` by ``prints``: (start, length, fingerprint) of every window.

    ``short`` lists the lengths under WINDOW that whole benchmark items have; runs of such a
    length are windows of their own, and their hash is their fingerprint.
    """
    kept = [c for c in hashed.columns if c != "hashes"]
    grams = hashed.withColumn("grams", _runs("hashes", GRAM, F.xxhash64))
    minima = grams.withColumn("minima", _runs("grams", WINDOW - GRAM + 1, F.least))

    def placed(prints: Column, length: int) -> Column:
        return F.transform(prints, lambda value, at: F.struct(
            at.alias("start"), F.lit(length).alias("length"), value.alias("fingerprint")))

    prints = [placed(F.col("minima"), WINDOW), *(placed(F.col(f"short{n}"), n) for n in short)]
    return (minima.withColumns({f"short{n}": _runs("hashes", n, _whole if n > 1 else F.xxhash64) for n in short})
            .select(*kept, F.concat(*prints).alias("prints")))


# The arrays of fingerprints are exploded with the `_outer` functions throughout: the others
# add a filter on the array's size, which would compute every array twice.


def _windows(prints: DataFrame) -> DataFrame:
    """The text of each exploded window: its words joined by blanks."""
    return prints.withColumn("window", F.array_join(F.slice("words", F.col("start") + 1, F.col("length")), " "))


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Count the words of each document that lie in a passage shared with a benchmark item.

    Reads ``doc_id`` and ``text`` of the documents, ``item_id`` and ``text`` of the benchmark.
    Words are lower-cased in A-Z. Each run of ten words of an item is a window; an item with
    fewer words, but not none, is one window. A document word inside any occurrence of a
    window is hit. Returns ``doc_id``, ``text_key`` (a hash of the text), ``n_words``,
    ``n_hit``, ``n_items`` (items with occurring windows), ``items_sha256`` (over their ids,
    sorted as strings and joined by commas) and ``contaminated`` (any word hit).

    Null texts have no words. Rows equal in doc_id and text give one row. Items without text
    match nothing; the words of an item without an id are hit, but it isn't counted.

    Documents and items meet on fingerprints first, which every shared window is certain to
    have in common. Only documents with such a meeting are read again, and there each meeting
    is extended to its whole window and compared as text.
    """
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    item_words = landed(benchmark.select("item_id", _words(F.translate("text", UPPER, LOWER)).alias("words"))
                        .where(F.size("words") > 0), "benchmark")
    short = sorted(r.n for r in item_words.select(F.size("words").alias("n")).where(F.col("n") < WINDOW)
                   .distinct().collect())  # at most nine lengths

    item_prints = _fingerprinted(item_words.withColumn("hashes", _hashes(F.col("words"))), short)
    item_windows = landed(
        _windows(item_prints.select("item_id", F.size("words").alias("n_words"), "words", F.inline_outer("prints")))
        .where(F.col("length") == F.least("n_words", F.lit(WINDOW)))
        .select("item_id", "fingerprint", "window").distinct(), "benchmark-windows")
    known = broadcast_if_small(item_windows.select("fingerprint").distinct().withColumn("known", F.lit(True)))
    windows = broadcast_if_small(item_windows.select("item_id", "window").distinct())

    hashed = texts.select("doc_id", "text_key", _hashes(_words(F.col("text"))).alias("hashes"))
    prints = _fingerprinted(hashed.withColumn("n_words", F.size("hashes").cast("long")), short)
    counted = landed(
        prints.select("doc_id", "text_key", "n_words",
                      F.explode_outer(F.array_distinct("prints.fingerprint")).alias("fingerprint"))
        .join(known, "fingerprint", "left").groupBy("doc_id", "text_key")
        .agg(F.max("n_words").alias("n_words"), F.coalesce(F.max("known"), F.lit(False)).alias("meets")), "word-counts")

    same = ["id", "key"]
    meeting = counted.where("meets").select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"))
    suspects = (texts.join(meeting, texts.doc_id.eqNullSafe(meeting.id) & (texts.text_key == meeting.key))
                .select(*same, _words(F.translate("text", UPPER, LOWER)).alias("words")))
    suspect_prints = _fingerprinted(suspects.withColumn("hashes", _hashes(F.col("words"))), short)
    hits = (_windows(suspect_prints.select(*same, "words", F.inline_outer("prints")).join(known, "fingerprint"))
            .select(*same, "start", "length", "window").join(windows, "window")
            .groupBy(*same).agg(
                F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("stop")))).alias("spans"),
                F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("words"), F.lit(0).alias("stop")),
        lambda so_far, span: F.struct(
            (so_far.words + F.greatest(F.lit(0), span.stop - F.greatest(span.start, so_far.stop))).alias("words"),
            F.greatest(so_far.stop, span.stop).alias("stop")),
        lambda so_far: so_far.words)
    found = hits.select(*same, covered.cast("long").alias("hit"), "items")
    n_hit = F.coalesce("hit", F.lit(0).cast("long"))
    return (counted.join(found, counted.doc_id.eqNullSafe(found.id) & (counted.text_key == found.key), "left")
            .select("doc_id", "text_key", "n_words", n_hit.alias("n_hit"),
                    F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
                    F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
                    (n_hit > 0).alias("contaminated")))


def without_benchmark_text(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the documents that share a window of words with the benchmark; see :func:`benchmark_overlap`."""
    found = (benchmark_overlap(documents, benchmark).where("contaminated")
             .select(F.col("doc_id").alias("id"), F.col("text_key").alias("key")))
    return documents.join(found, documents["doc_id"].eqNullSafe(found["id"])
                          & (F.xxhash64(documents["text"]) == found["key"]), "left_anti")
