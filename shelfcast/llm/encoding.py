"""Encoding texts with a `tokenizers` model inside Spark tasks."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Pieces of text whose ids one Python worker remembers (about 200 bytes each), and the longest among them in characters.
REMEMBERED_PIECES, LONGEST_REMEMBERED = 400_000, 64
# Characters encoded at a time, and pieces joined for one call of the model.
TEXT_BLOCK, PIECE_BLOCK = 2_000_000, 64

# A blank that doesn't begin a word. Everywhere else a text may be cut before a blank.
_LOOSE_BLANK = re.compile(r" (?:\s|\Z)")


def model_text(path: str) -> str:
    """The content of a tokenizer file, to be handed to tasks that can't see the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class WordEncoder:
    """Encodes texts exactly as the model does, but each blank-separated piece only once.

    Splitting patterns of word and byte-level models never join characters across a blank
    that begins a word, so the ids of a text are those of its pieces in a row. Texts that
    hold special tokens or runs of blanks are encoded whole.
    """

    def __init__(self, model: str):
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_str(model)
        self.model.no_truncation()
        self.model.no_padding()
        special = {token.content: number for number, token in self.model.get_added_tokens_decoder().items()}
        self.mark, self.mark_id = next(iter(special.items()))
        self.special = re.compile("|".join(map(re.escape, special)))
        self.keeps_blanks = bool(self.model.encode(" ", add_special_tokens=False).ids)
        self.first: dict[str, bytes] = {}
        self.rest: dict[str, bytes] = {}

    def _learn(self, pieces: set[str], known: dict[str, bytes], lead: str) -> list[str]:
        """Make ``known`` hold all ``pieces``; returns those too long to stay there."""
        if len(known) > REMEMBERED_PIECES:
            known.clear()
        new = list(pieces.difference(known))
        groups = [new[k:k + PIECE_BLOCK] for k in range(0, len(new), PIECE_BLOCK)]
        joined = [lead + (self.mark + lead).join(group) for group in groups]
        for group, encoded in zip(groups, self.model.encode_batch_fast(joined, add_special_tokens=False)):
            ids = np.array(encoded.ids, "<u4")
            raw, start = ids.tobytes(), 0
            for piece, stop in zip(group, [*np.flatnonzero(ids == self.mark_id).tolist(), ids.size]):
                known[piece] = raw[4 * start:4 * stop]
                start = stop + 1
        return [piece for piece in new if len(piece) > LONGEST_REMEMBERED]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        found: list = [None] * len(texts)
        whole = [k for k, text in enumerate(texts)
                 if self.special.search(text) or self.keeps_blanks and _LOOSE_BLANK.search(text)]
        for k, encoded in zip(whole, self.model.encode_batch_fast([texts[k] for k in whole], add_special_tokens=False)):
            found[k] = np.array(encoded.ids, "<u4").tobytes()
        pieces = {k: text.split(" ") for k, text in enumerate(texts) if found[k] is None}
        if self.keeps_blanks:
            long = self._learn({parts[0] for parts in pieces.values()}, self.first, "")
            heads = {k: self.first[parts[0]] for k, parts in pieces.items()}
            pieces = {k: parts[1:] for k, parts in pieces.items()}
            for piece in long:
                del self.first[piece]
        else:
            heads = dict.fromkeys(pieces, b"")
        long = self._learn(set().union(*pieces.values()), self.rest, " " if self.keeps_blanks else "")
        for k, parts in pieces.items():
            found[k] = heads[k] + b"".join(map(self.rest.__getitem__, parts))
        for piece in long:
            del self.rest[piece]
        return found

    def encode_column(self, column: pa.Array) -> Iterator[bytes]:
        """Encode a column of texts in bounded blocks; null counts as empty."""
        block, size = [], 0
        for value in column:
            block.append(value.as_py() or "")
            size += len(block[-1])
            if size >= TEXT_BLOCK:
                yield from self.encode(block)
                block, size = [], 0
        yield from self.encode(block)


@lru_cache(maxsize=2)
def word_encoder(model: str) -> WordEncoder:
    """The encoder of this Python worker, kept from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return WordEncoder(model)


@lru_cache(maxsize=2)
def token_bytes(model: str) -> list[bytes]:
    """What each id of a byte-level model stands for.

    Such vocabularies write a byte as the character of its code when that is printable in
    Latin-1, and as the next free character from 256 on otherwise.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    byte = {chr(code if code in printable else next(others)): code for code in range(256)}
    tokenizer = word_encoder(model).model
    special = {number: token.content for number, token in tokenizer.get_added_tokens_decoder().items()}
    table = [b""] * tokenizer.get_vocab_size()
    for token, number in tokenizer.get_vocab().items():
        table[number] = special[number].encode() if number in special else bytes(byte[c] for c in token)
    return table
