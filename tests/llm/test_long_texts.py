"""The chunked encoder on texts without blanks, against the library."""

import os
import random

import pytest
from tokenizers import Tokenizer


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_work_follows_the_length_of_text_without_blanks(model, monkeypatch):
    from shelfcast.llm.chunked_bpe import ChunkEncoder

    rng = random.Random(1)
    library = Tokenizer.from_str(model)
    for characters in ("日本語漢字仮名交文中國人民", "abcdefgh", "ab1'sé\n"):
        text = "".join(rng.choice(characters) for _ in range(200_000))
        encoder, encoded = ChunkEncoder(model), []
        whole = encoder.words.encode
        monkeypatch.setattr(encoder.words, "encode", lambda texts: encoded.extend(map(len, texts)) or whole(texts))
        assert encoder.encode(text) == library.encode(text, add_special_tokens=False).ids
        assert sum(encoded) < 1.5 * len(text)
        assert max(map(len, encoder.words.first)) <= 64  # long stretches aren't remembered
        monkeypatch.undo()


def test_joins_of_random_texts_agree(model, monkeypatch):
    import numpy as np

    from shelfcast.llm import chunked_bpe

    monkeypatch.setattr(chunked_bpe, "CUT_MASK", np.uint32(15))  # chunks of 16 bytes, so that most of the text is near a join
    rng = random.Random(7)
    encoder, library = chunked_bpe.ChunkEncoder(model), Tokenizer.from_str(model)
    parts = ["ab", "The", " ", "  ", "\n\n", "'s", "don't", "漢字", "のは", "é", "123", "!?", "😀", "　", "word,", "..."]
    for _ in range(1_500):
        some = rng.sample(parts, rng.randint(1, 6))
        text = "".join(rng.choice(some) for _ in range(rng.randint(0, 150)))
        assert encoder.encode(text) == library.encode(text, add_special_tokens=False).ids
