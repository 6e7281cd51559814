"""Quality rules that judge a text by how a public vocabulary cuts it into tokens."""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.landing import landed
from shelfcast.llm.shingles import mix

# Characters of markup and decoration.
SYMBOLS = b"#*$%&|<>"
# Words of a repeated passage; entropy is measured over as many tokens at a time as WINDOW says.
PASSAGE, WINDOW = 5, 64
# The least distance from a language's middle that can reject: bits of entropy per token (of 6 possible),
# a share of the middle's characters per token (texts of one window vary by 5 hundredths), and a share of byte tokens.
LEAST_BITS, LEAST_FERTILITY, LEAST_BYTES = 0.25, 0.25, 0.05
# How many robust standard deviations a band spans to either side.
SPREADS = 6.0

# Words whose tokens one Python worker remembers, and the longest among them in bytes.
REMEMBERED_WORDS, LONGEST_REMEMBERED = 400_000, 64

MEASURES = ("doc_id long, language string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
            "n_repeat_words long, n_tokens long, chars_per_token double, byte_share double, token_bits double")


class WordTokens(dict):
    """The token ids of words, as bytes of 32-bit numbers; the oldest words are forgotten first."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        self.is_byte = np.array([self.model.is_byte(number) for number in range(self.model.vocab_size())])

    def __missing__(self, word: bytes) -> bytes:
        ids = array("I", self.model.encode(word.decode("utf-8", "replace"))).tobytes()
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_WORDS:
                for old in list(islice(self, REMEMBERED_WORDS // 2)):
                    del self[old]
            self[word] = ids
        return ids


def repeated_words(words: list[bytes], width: int = PASSAGE) -> int:
    """How many words lie in a run of ``width`` words that occurs twice or more in the text."""
    count = len(words) - width + 1
    if count < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = codes[:count]
    for k in range(1, width):
        runs = mix(runs * np.uint64(0x9E3779B97F4A7C15) + codes[k:count + k])
    ordered = np.sort(runs)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not again.size:
        return 0
    starts = np.flatnonzero(np.isin(runs, again))
    edges = np.zeros(len(words) + 1, np.int64)
    edges[starts] += 1
    edges[starts + width] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def token_bits(ids: np.ndarray, window: int = WINDOW) -> float | None:
    """Mean entropy in bits of the tokens in consecutive windows, which doesn't depend on the text's length.

    The last window ends with the text and may overlap the one before. None below one window.
    """
    if ids.size < window:
        return None
    rest = ids.size % window
    parts = np.concatenate([ids[:ids.size - rest], ids[-window:] if rest else ids[:0]]).astype(np.int64)
    place = np.repeat(np.arange(parts.size // window, dtype=np.int64), window)
    ordered = np.sort(parts + (place << 32))
    counts = np.diff(np.flatnonzero(np.diff(ordered, prepend=-1)), append=ordered.size)
    return float(np.log2(window) - (counts * np.log2(counts)).sum() / ordered.size)


def _measure(model: bytes):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens(model)
        names = [part.split()[0] for part in MEASURES.split(", ")]
        for batch in batches:
            found = []
            for value in batch.column("text"):
                text = value.as_py() or b""
                words, lines = text.split(), [line for line in text.split(b"\n") if line.strip()]
                ids = np.frombuffer(b"".join(map(tokens.__getitem__, words)), np.uint32)
                chars = len(b"".join(words).decode("utf-8", "replace"))
                found.append((len(words), chars, sum(text.count(symbol) for symbol in SYMBOLS),
                              len(lines) - len(set(lines)), repeated_words(words), ids.size,
                              chars / ids.size if ids.size else None,
                              float(tokens.is_byte[ids].mean()) if ids.size else None, token_bits(ids)))
            columns = list(zip(*found)) or [()] * 9
            types = [pa.int64()] * 6 + [pa.float64()] * 3
            yield pa.record_batch([batch.column("doc_id"), batch.column("language"), *map(pa.array, columns, types)], names)
    return measure


def text_measures(documents: DataFrame, model: bytes) -> DataFrame:
    """Count words, symbols, repeats and tokens of every text; columns as in ``MEASURES``.

    ``model`` is the content of a sentencepiece model file. Every word is cut into tokens on its own.
    """
    language = F.col("lang").cast("string") if "lang" in documents.columns else F.lit(None).cast("string")
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), language.alias("language"),
                            F.col("text").cast("string").cast("binary").alias("text")).mapInArrow(_measure(model), MEASURES)


def language_bands(measures: DataFrame, spreads: float = SPREADS) -> DataFrame:
    """The accepted range of every measure per language, from all texts of at least one window.

    A band is the median plus and minus ``spreads`` robust standard deviations (the distance of the
    quartiles over 1.35), and never narrower than the LEAST constants. So junk or copies, even many,
    hardly move it.
    """
    def ranged(name: str, least) -> list:
        low, middle, high = (F.col(f"_{name}")[k] for k in range(3))
        width = F.greatest(spreads * (high - low) / 1.35, least(middle))
        return [(middle - width).alias(f"{name}_from"), (middle + width).alias(f"{name}_to")]

    quartiles = [F.percentile_approx(name, [0.25, 0.5, 0.75], 10_000).alias(f"_{name}")
                 for name in ("chars_per_token", "byte_share", "token_bits")]
    return (measures.where("token_bits is not null").groupBy("language").agg(*quartiles)
            .select(F.col("language").alias("band_language"),
                    *ranged("chars_per_token", lambda middle: LEAST_FERTILITY * middle),
                    *ranged("byte_share", lambda middle: F.lit(LEAST_BYTES)),
                    *ranged("token_bits", lambda middle: F.lit(LEAST_BITS))))


def judge_quality(documents: DataFrame, model: bytes, spreads: float = SPREADS) -> DataFrame:
    """Decide for every text whether it reads like its language.

    Reads ``doc_id``, ``text`` and, if there is one, ``lang``. A text fails the base rules with fewer
    than 10 words, or when over a fifth of its words lie in repeated five-word passages. It fails the
    vocabulary's rules when its characters per token or the entropy of its tokens leave the band of
    its language, or when it has more byte tokens than the band allows.

    One row per row: the measures, ``base_failed``, ``reason`` (the first rule that failed, else null)
    and ``kept``. A null or empty text has no words and fails. Texts shorter than one window of tokens
    are judged by the base rules alone: their shares vary too much. Rows without a language
    form a language of their own, repeated rows give repeated results, an empty table an empty one.
    """
    measures = landed(text_measures(documents, model), "text-measures")
    bands = language_bands(measures, spreads)
    long_enough = F.col("token_bits").isNotNull()
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    reason = (F.when(F.col("n_words") < 10, "few words").when(F.col("base_failed"), "repeated passages")
              .when(long_enough & ~F.col("token_bits").between(F.col("token_bits_from"), F.col("token_bits_to")), "token entropy")
              .when(long_enough & ~F.col("chars_per_token").between(F.col("chars_per_token_from"), F.col("chars_per_token_to")),
                    "characters per token")
              .when(long_enough & (F.col("byte_share") > F.col("byte_share_to")), "byte tokens"))
    return (measures.join(bands, F.col("language").eqNullSafe(F.col("band_language")), "left")
            .withColumn("base_failed", base_failed).withColumn("reason", reason)
            .select(*measures.columns, "base_failed", "reason", F.col("reason").isNull().alias("kept")))
