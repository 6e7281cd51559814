"""Byte-level BPE that encodes passages shared by documents once."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import small_batches
from shelfcast.llm.encoding import token_bytes, word_encoder
from shelfcast.llm.shingles import mix

# A chunk ends where the low bits of the rolling hash are all zero: every 1,024 bytes on average.
CUT_MASK = np.uint32(1023)
# Bytes of chunks that one task remembers.
REMEMBERED_BYTES = 64 << 20

# Tokens on either side of a join within which a word is looked for.
NEAR_TOKENS = 16

# Bytes that begin a white-space character in UTF-8.
_MAYBE_SPACE = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"

_GEAR = mix(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)


def cut_places(data: bytes) -> np.ndarray:
    """Where to cut a UTF-8 text: between characters, chosen by the 32 bytes before alone.

    So a passage that occurs in several documents is cut alike in all of them, but for its
    first and last chunk.
    """
    raw = np.frombuffer(data, np.uint8)
    rolling = _GEAR[raw]
    for width in (1, 2, 4, 8, 16):
        longer = rolling.copy()
        longer[width:] += rolling[:-width] << np.uint32(width)
        rolling = longer
    places = np.flatnonzero(rolling[:-1] & (CUT_MASK << np.uint32(16)) == 0) + 1
    return places[(raw[places] & 0xC0) != 0x80]


class ChunkEncoder:
    """Encodes texts chunk by chunk and mends the ids where two chunks meet."""

    def __init__(self, model: str):
        self.words, self.bytes = word_encoder(model), token_bytes(model)
        # Tokens of a blank and the beginning of a word: a text may be cut before them.
        self.opens = [t[:1] == b" " and len(t) > 1 and t[1] not in _MAYBE_SPACE for t in self.bytes]
        self.starts_character = [t[:1] != b"" and t[0] & 0xC0 != 0x80 for t in self.bytes]
        self.known: dict[bytes, list[int]] = {}
        self.size = 0

    def _ids(self, texts: list[bytes]) -> list[list[int]]:
        return [np.frombuffer(ids, "<u4").tolist() for ids in self.words.encode([t.decode() for t in texts])]

    def encode(self, text: str) -> list[int]:
        data = text.encode()
        if self.words.special.search(text):
            return self._ids([data])[0]
        places = [0, *cut_places(data).tolist(), len(data)] if data else [0, 0]
        chunks = [data[a:b] for a, b in zip(places, places[1:])]
        new = [c for c in dict.fromkeys(chunks) if c not in self.known]
        if self.size > REMEMBERED_BYTES:
            self.known, self.size, new = {}, 0, list(dict.fromkeys(chunks))
        self.known.update(zip(new, self._ids(new)))
        self.size += sum(map(len, new))
        ids = list(self.known[chunks[0]])
        for chunk in chunks[1:]:
            self._append(ids, self.known[chunk])
        return ids

    def _append(self, ids: list[int], more: list[int]) -> None:
        """Add the ids of the next chunk, encoding anew what lies around the join until the result agrees.

        The stretch to encode begins and ends where a word opens, if that is near. Otherwise, as in text without blanks,
        it begins and ends anywhere between characters, and holds once its first and last token come out as they were:
        byte-pair encodings are right as a whole when every two neighbouring tokens are. If they don't, it doubles.
        """
        reach = NEAR_TOKENS
        while more:
            start, at_word = self._opening(ids, len(ids) - 1, -1, reach)
            stop, to_word = self._opening(more, 0, 1, reach)
            before, after = ids[start:], more[:stop]
            if not after and to_word:
                break
            found = self._ids([b"".join(map(self.bytes.__getitem__, before + after))])[0]
            if (at_word or found[:1] == before[:1]) and (to_word or found[-1:] == after[-1:]):
                ids[start:] = found
                break
            reach *= 2
        else:
            stop = 0
        ids += more[stop:]

    def _opening(self, ids: list[int], at: int, way: int, reach: int) -> tuple[int, bool]:
        """From ``at`` on, where a word opens or the ids end, within ``reach`` tokens; else a place between characters
        beyond them. And whether it is the former."""
        edge = 0 if way < 0 else len(ids)
        while at != edge:
            if 0 <= at < len(ids) and self.opens[ids[at]]:
                return at, True
            if reach <= 0 and self.starts_character[ids[at]]:
                return at, False
            at, reach = at + way, reach - 1
        return max(edge, 0), True

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")


def _round_trip(model: str):
    def round_trip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(model)
        names = [str(number) for number in range(len(encoder.bytes))]
        for batch in batches:
            sizes, codes, texts = [], [], []
            for text in batch.column("text"):
                ids = encoder.encode(text.as_py() or "")
                sizes.append(len(ids))
                codes.append(hashlib.sha256(",".join(map(names.__getitem__, ids)).encode()).hexdigest())
                texts.append(hashlib.sha256(encoder.decode(ids).encode()).hexdigest())
            yield pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(codes, pa.string()),
                                   pa.array(texts, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
    return round_trip


def _encode(model: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(model)
        for batch in batches:
            ids = [encoder.encode(text.as_py() or "") for text in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])
    return encode


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def encode_documents(documents: DataFrame, model: str) -> DataFrame:
    """The ids of each text: ``doc_id``, ``ids``. ``model`` is the content of a byte-level tokenizer file.

    One row per row, in any number of copies; a null text counts as empty and has no ids.
    """
    return _texts(documents).transform(small_batches).mapInArrow(_encode(model), "doc_id long, ids array<int>")


def encoding_round_trip(documents: DataFrame, model: str) -> DataFrame:
    """Encode and decode each text: number of ids, SHA-256 of the ids and of the decoded text.

    The ids are hashed as decimal numbers joined by commas. Rows as in :func:`encode_documents`.
    """
    return _texts(documents).transform(small_batches).mapInArrow(
        _round_trip(model), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
