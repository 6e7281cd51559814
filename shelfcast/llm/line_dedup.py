"""Delete passages that repeat across documents, line by line, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.landing import landed

# A run of equal lines with at least so many words is a repeated passage.
MIN_WORDS = 50

_DOC = ["doc", "key"]


def _line_windows(documents: DataFrame, min_words: int) -> DataFrame:
    """For every line, the shortest run of lines from it, and the shortest up to it, of ``min_words``.

    Each run carries its fingerprint, the smallest line hash in it, and a hash of its content.
    """
    lines = (documents.select(F.col("doc_id").alias("doc"), F.xxhash64("text").alias("key"),
                              F.posexplode_outer(F.split("text", "\n")).alias("at", "line"))
             .select(*_DOC, "at", F.xxhash64(F.btrim("line", F.lit(" \t\r"))).alias("hash"),
                     F.regexp_count("line", F.lit(r"\S+")).alias("words"))
             .where("words > 0").repartition(*_DOC)
             .groupBy(*_DOC, "at").agg(F.first("hash").alias("hash"), F.first("words").alias("words")))
    document = Window.partitionBy(*_DOC)
    upto = F.sum("words").over(document.orderBy("at").rowsBetween(Window.unboundedPreceding, 0))
    counted = lines.withColumn("upto", upto).withColumn("before", F.col("upto") - F.col("words"))
    # Every counted line has a word, so these ranges end with the line that completes the run.
    ahead = document.orderBy("before").rangeBetween(0, min_words - 1)
    behind = document.orderBy("upto").rangeBetween(1 - min_words, 0)

    def run(over) -> Column:
        return F.struct(F.min("at").over(over).alias("start"), F.max("at").over(over).alias("stop"),
                        F.sum("words").over(over).alias("words"),
                        F.min(F.struct("hash", "at")).over(over).alias("least"),
                        F.xxhash64(F.collect_list("hash").over(over)).alias("content"))

    return (counted.select(*_DOC, run(ahead).alias("ahead"), run(behind).alias("behind"))
            .select(*_DOC, F.inline(F.array("ahead", "behind")))
            .where(F.col("words") >= min_words)
            .select(*_DOC, "start", "stop", F.col("least.hash").alias("fingerprint"),
                    F.col("least.at").alias("chosen"), "content"))


def repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The lines to delete: ``doc``, ``key`` (a hash of the text) and the sorted array ``lines``.

    The first occurrence of a passage, by doc_id and position, stays. Later ones go, also
    within one document unless they overlap the first.
    """
    runs = landed(_line_windows(documents, min_words), "line-windows")
    place = F.struct(*_DOC, "chosen")
    meeting = (runs.groupBy("fingerprint").agg(F.min(place).alias("first"), F.max(place).alias("last"))
               .where("first <> last").select("fingerprint"))
    candidates = runs.join(meeting, "fingerprint", "left_semi").select(*_DOC, "start", "stop", "content")
    span = F.struct(*_DOC, "start", "stop")
    originals = (candidates.groupBy("content").agg(F.min(span).alias("first"), F.max(span).alias("last"))
                 .where("first <> last").select("content", "first"))
    here = F.col("doc").eqNullSafe(F.col("first.doc")) & (F.col("key") == F.col("first.key"))
    later = candidates.join(originals, "content").where(~here | (F.col("start") > F.col("first.stop")))
    return (later.select(*_DOC, F.explode(F.sequence("start", "stop")).alias("at"))
            .groupBy(*_DOC).agg(F.array_sort(F.collect_set("at")).alias("lines")))


def without_repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Delete later copies of passages: runs of equal lines with ``min_words`` words or more.

    Reads ``doc_id`` and ``text``. Returns every row with all its columns, ``text`` without the
    deleted lines, and ``deleted_lines``, their number. Lines are compared without blanks at
    their ends; blank lines don't interrupt a passage. A document that consists of repeated
    passages only is left with an empty text. Null texts stay null. Rows equal in doc_id and
    text count as one document and keep the same lines.

    Every passage contains the windows of lines that begin in it and reach ``min_words``; equal
    windows have equal smallest hashes. So all copies meet on these fingerprints, and each
    meeting is extended both ways by the windows from and up to each line around it.
    """
    found = repeated_lines(documents, min_words)
    row = documents["doc_id"].eqNullSafe(found["doc"]) & (F.xxhash64(documents["text"]) == found["key"])
    lines = F.when(found["lines"].isNotNull(), F.split(documents["text"], "\n"))
    joined = documents.join(found, row, "left").select(
        *(documents[c] for c in documents.columns if c != "deleted_lines"),
        lines.alias("_all_lines"), found["lines"].alias("_gone"))
    left = F.array_except(F.sequence(F.lit(0), F.size("_all_lines") - 1), "_gone")
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(left, lambda at: F.get("_all_lines", at)), "\n"))
    return (joined.withColumns({"text": text, "deleted_lines": F.coalesce(F.size("_gone"), F.lit(0)).cast("long")})
            .drop("_all_lines", "_gone"))
