"""Toxic passages as maximum-scoring segments of token log-odds."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.batches import small_batches
from shelfcast.llm.landing import landed

_LETTERS = re.compile(r"[^\W\d_]+")

# The lexicon is fitted on at most so many labelled documents, those with the smallest hash of doc_id.
FIT_DOCUMENTS = 20_000
# A word not seen in the fit counts by its beginning, so that it shares the evidence of its other forms.
STEM = 5
# A token is toxic when it is so much likelier in toxic documents (as a logarithm), and when the
# root of its log-likelihood ratio, which is normal by chance, is so large.
# Tokens with low odds also occur in clean texts; only a passage with several of them counts.
LEAST_ODDS, SIGNIFICANT = 1.5, 4.5
# Pseudo-counts of the Dirichlet priors: one dealt over the tokens as in all texts together, and
# one that deals so many documents to each word as its beginning is dealt between the classes.
PRIOR, STEM_PRIOR = 1_000.0, 10.0
REJECT = 0.7
# At most this share of the distinct clean texts in the sample may be rejected, not counting this
# many that may be toxic and labelled clean by mistake.
CLEAN_REJECTED, MISLABELLED = 0.002, 1
# Stands for the expected number of segments where a text has none: its score is 0.
NONE_FOUND = 1e300


@dataclass(frozen=True)
class ToxicityModel:
    """``weights``: log-odds of each toxic word and toxic word beginning; ``other``: of any other word (below zero).

    A beginning has a ``*`` at its end and stands for the words not seen in the fit. A seen word that is
    not toxic, though its beginning is, weighs 0 here and counts as any other word.
    ``scale`` is the K of the extreme-value law: clean text of n words holds K * n * exp(-s)
    segments that score s or more.
    """

    weights: tuple[tuple[str, float], ...]
    other: float
    scale: float


def _sampled(labels: DataFrame, size: int) -> DataFrame:
    """At most ``size`` labelled documents, those with the smallest hash of their id: ``id`` and ``toxic``."""
    usable = labels.where("toxic is not null and doc_id is not null").select(F.col("doc_id").alias("id"), "toxic")
    share = min(1.0, 2 * (size + 50) / max(usable.count(), 1))
    # The hash lets through about twice the sample, so that its sort does not grow with the table.
    few = usable if share == 1.0 else usable.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000_007)) < int(share * 1_000_000_007))
    return few.orderBy(F.pmod(F.xxhash64("id"), F.lit(1_000_000_007)), "id", "toxic").limit(size)


def _word_counts(sample: DataFrame) -> DataFrame:
    """In how many toxic documents, and in how many at all, each word occurs: ``word``, ``stem``, ``bad``, ``all``."""
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}]+"), lambda word: word != "")
    near = F.xxhash64(F.left(F.get("words", F.col("at") - 1), F.lit(STEM)), F.lit(0),
                      F.left(F.get("words", F.col("at") + 1), F.lit(STEM)))
    each = (sample.select("id", "toxic", words.alias("words"))
            .select("id", "toxic", "words", F.posexplode("words").alias("at", "word"))
            .groupBy("word", "toxic", near.alias("near")).agg(F.min("id").alias("id"))
            .select("word", "toxic", "id").distinct())
    return each.groupBy("word", F.left("word", F.lit(STEM)).alias("stem")).agg(
        F.sum(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("bad"), F.count("*").alias("all"))


def fit_toxicity(documents: DataFrame, labels: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> ToxicityModel:
    """Learn which words mark toxic documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; rows with null are ignored). A word's count
    is the number of documents it occurs in; a neighbourhood (the word before and after) counts
    for the first document only, so copies of one document hardly add to it. Its log-odds
    between the two classes have informative Dirichlet priors: one holds rare words near
    zero, the other near the odds of all words that begin alike. Words and beginnings are toxic
    when their own evidence, or that of their beginning, is significant; all such words are kept.
    The scale of the extreme-value law is set by the strongest segments of the distinct clean
    texts in the sample. Without labels of both classes nothing is toxic. Other columns of both
    tables are not read.
    """
    sample = (documents.select("doc_id", "text")
              .join(F.broadcast(_sampled(labels, fit_documents)), F.col("doc_id") == F.col("id")).where("text is not null"))
    counts = landed(_word_counts(sample), "words")
    total = counts.agg(F.sum("bad").alias("bad"), F.sum("all").alias("all")).first()
    bad, every = float(total.bad or 0), float(total["all"] or 0)
    if not bad or bad == every:
        return ToxicityModel((), -1.0, 1.0)
    good = every - bad

    def odds(in_bad: Column, in_good: Column) -> Column:
        return F.log(in_bad / (bad + PRIOR - in_bad)) - F.log(in_good / (good + PRIOR - in_good))

    def surprise(in_bad: Column, in_all: Column) -> Column:
        in_good = in_all - in_bad
        return F.sqrt(F.abs(2 * (F.when(in_bad > 0, in_bad * F.log(in_bad / (in_all * (bad / every)))).otherwise(0.0)
                                 + F.when(in_good > 0, in_good * F.log(in_good / (in_all * (good / every)))).otherwise(0.0))))

    alike = Window.partitionBy("stem")
    prior, stem_prior = F.col("all") * (PRIOR / every), F.col("stem_all") * (PRIOR / every)
    stem_bad, stem_good = F.col("stem_bad") + stem_prior, F.col("stem_all") - F.col("stem_bad") + stem_prior
    dealt = STEM_PRIOR * stem_bad / (stem_bad + stem_good)
    judged = (counts.withColumns({"stem_bad": F.sum("bad").over(alike), "stem_all": F.sum("all").over(alike)})
              .withColumns({"odds": odds(F.col("bad") + prior + dealt, F.col("all") - F.col("bad") + prior + STEM_PRIOR - dealt),
                            "stem_odds": odds(stem_bad, stem_good)})
              .withColumns({
                  "stem_toxic": (F.col("stem_bad") > 1) & (F.col("stem_odds") >= LEAST_ODDS)
                  & (surprise(F.col("stem_bad"), F.col("stem_all")) >= SIGNIFICANT),
                  "own": (F.col("bad") > 1) & (surprise(F.col("bad"), F.col("all")) >= SIGNIFICANT)})
              .withColumn("toxic", (F.col("odds") >= LEAST_ODDS) & (F.col("own") | F.col("stem_toxic"))))
    # The words of a bounded sample, and of those only the toxic ones and others that begin like them.
    found = (judged.where("toxic or stem_toxic")
             .select("word", "stem", "bad", "all", "odds", "toxic", "stem_odds", "stem_toxic").orderBy("word").collect())
    hits = [r for r in found if r.toxic]
    share_bad = sum(r.bad for r in hits) / bad
    share_good = sum(r["all"] - r.bad for r in hits) / good
    other = math.log((1 - min(share_bad, 0.99)) / (1 - min(share_good, 0.98)))
    # Clean text of `good` words held `seen` segments of one toxic token.
    seen = sum(r["all"] - r.bad for r in hits) + 0.5
    scale = seen / good * math.exp(min((r.odds for r in hits), default=0.0))
    weights = {r.word: r.odds if r.toxic else 0.0 for r in found} | {
        r.stem + "*": r.stem_odds for r in found if r.stem_toxic and len(r.stem) == STEM}
    model = ToxicityModel(tuple(weights.items()), min(other, -1e-3), 1.0)

    clean = (_expected_by_chance(sample.where("toxic = 0"), model)
             .groupBy("text_key").agg(F.min("expected").alias("expected")))
    allowed = MISLABELLED + int(CLEAN_REJECTED * clean.count())
    strongest = clean.orderBy("expected").limit(allowed + 1).collect()  # a small share of a bounded sample
    if len(strongest) > allowed and strongest[-1].expected < NONE_FOUND:
        scale = max(scale, -math.log(REJECT) / strongest[-1].expected * (1 + 1e-9))
    return replace(model, scale=scale)


def best_segments(hits: list[tuple[int, float]], other: float) -> list[tuple[float, int, int]]:
    """All maximal scoring segments, in one pass: (score, first word, last word).

    ``hits`` has position and weight of the words that score above zero, in order; each word
    between them scores ``other``. A segment is maximal if no longer one scores more and no part
    of it scores as much. A stack holds the candidates with the sums before and after them;
    a new one joins the nearest that starts lower, if it also ends lower.
    """
    stack: list[tuple[float, float, int, int]] = []
    total, last = 0.0, -1
    for at, weight in hits:
        total += other * (at - last - 1)
        low, high, first = total, total + weight, at
        while True:
            k = len(stack) - 1
            while k >= 0 and stack[k][0] >= low:
                k -= 1
            if k < 0 or stack[k][1] >= high:
                break
            low, first = stack[k][0], stack[k][2]
            del stack[k:]
        stack.append((low, high, first, at))
        total, last = high, at
    return [(high - low, first, stop) for low, high, first, stop in stack]


class PassageFinder:
    """Finds the toxic passages of texts; holds the lexicon of one model in a form for fast search."""

    def __init__(self, model: ToxicityModel):
        import ahocorasick

        self.model, self.weights = model, dict(model.weights)
        self.starts = ahocorasick.Automaton()
        for start in {word.rstrip("*")[:STEM] for word in self.weights}:
            self.starts.add_word(start, start)
        if self.weights:
            self.starts.make_automaton()

    def __call__(self, text: str) -> tuple[int, list[tuple[float, int, int]]]:
        """The number of words of a text, and its segments with their expected number by chance."""
        words = text.count(" ") + text.count("\n") + 1
        if not self.weights:
            return words, []
        lowered, hits, seen, place = text.lower(), [], 0, 0
        for stop, begins in self.starts.iter(lowered):
            start = stop + 1 - len(begins)
            if start and lowered[start - 1].isalpha():
                continue  # inside a word
            word = _LETTERS.match(lowered, start).group()
            if word[:STEM] != begins:
                continue  # a short token is a whole word
            weight = self.weights.get(word)
            if weight is None:
                weight = self.weights.get(begins + "*", 0.0)
            if weight <= 0:
                continue
            place += lowered.count(" ", seen, start) + lowered.count("\n", seen, start)
            seen = start
            hits.append((max(place, hits[-1][0] + 1 if hits else 0), weight))
        expected = self.model.scale * words
        return words, [(expected * math.exp(-min(score, 700.0)), first, last)
                       for score, first, last in best_segments(hits, self.model.other)]


def _segments(model: ToxicityModel):
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = PassageFinder(model)
        for batch in batches:
            least, counts = [], []
            for text in batch.column("text"):
                _, found = find(text.as_py() or "")
                chance = [expected for expected, _, _ in found]
                least.append(min(chance, default=NONE_FOUND))
                counts.append(sum(expected < -math.log(REJECT) for expected in chance))
            yield pa.record_batch([batch.column("doc_id"), batch.column("text_key"), pa.array(least, pa.float64()),
                                   pa.array(counts, pa.int64())], ["doc_id", "text_key", "expected", "n_passages"])
    return segments


def _expected_by_chance(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per text, how many segments as strong as its strongest one clean text of its length holds."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"),
                             F.col("text").cast("string").alias("text"))
    return texts.transform(small_batches).mapInArrow(
        _segments(model), "doc_id long, text_key long, expected double, n_passages long")


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every text for toxicity: ``doc_id``, ``text_key``, ``score`` and ``n_passages``.

    The score is the chance that clean text of the same length holds no segment as strong as
    the text's strongest one; texts without toxic tokens, empty and null ones score 0. Repeated
    rows give repeated results, and an empty table none. Columns other than ``doc_id`` and ``text`` are not read.
    ``n_passages`` counts the segments that would reject the document on their own.
    """
    return _expected_by_chance(documents, model).select(
        "doc_id", "text_key", F.exp(-F.col("expected")).alias("score"), "n_passages")


def without_toxic(documents: DataFrame, labels: DataFrame, reject: float = REJECT) -> DataFrame:
    """Drop the documents that score ``reject`` or more; all columns stay as they are."""
    found = (score_toxicity(documents, fit_toxicity(documents, labels)).where(F.col("score") >= reject)
             .select(F.col("doc_id").alias("id"), "text_key").distinct())
    return documents.join(found, documents["doc_id"].eqNullSafe(found["id"])
                          & (F.xxhash64(documents["text"]) == found["text_key"]), "left_anti")
