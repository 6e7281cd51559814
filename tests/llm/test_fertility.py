"""Vocabulary-based quality rules on made-up texts."""

import os
import random

import pytest

DOCS = "doc_id long, text string, lang string, kept string, n_words int"  # the last two clash with result columns


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def _prose(rng, n):
    vocabulary = ("the of and market river old house winter people garden light under stone bridge morning letter "
                  "children found across small country window water never always song evening paper street").split()
    return " ".join(rng.choice(vocabulary) + rng.choice(["", "", "", ",", "."]) for _ in range(n))


def test_counts_equal_their_definition(spark, model):
    from shelfcast.llm.fertility import text_measures

    rng = random.Random(4)
    texts = [_prose(rng, 60), "a b c d e f a b c d e g a b c d e", "x x x x x x", "#a *b\n#a *b\n \n \n|é|", " one\x1ctwo\xa0three \x0b four ",
             "日本語のテキスト 日本語", None, "", "v" * 300_000]
    docs = spark.createDataFrame([(k, text, "en", "x", 1) for k, text in enumerate(texts)], DOCS)
    for row in text_measures(docs, model).collect():
        text = texts[row.doc_id] or ""
        words = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in text).split(" ") if w]
        runs = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        repeated = {k + j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
    assert row.language == "en"


def test_junk_goes_and_prose_stays(spark, model):
    from shelfcast.llm.fertility import judge_quality

    rng = random.Random(1)
    prose = [_prose(rng, rng.randint(80, 300)) for _ in range(60)]
    copies = [prose[0]] * 60  # copies of one text don't narrow the band
    coded = ["".join(rng.choice("ABCDEFGHJKabcdefghjk0123456789+/") for _ in range(600)) + " end" * 9]
    odd = ["€€ ".join(_prose(rng, 150).split()), " ".join(chr(rng.randrange(0x12000, 0x12300)) * 4 for _ in range(60))]
    texts = prose + copies + coded + odd + [None, "", "too short"]
    docs = spark.createDataFrame([(k, text, None, "x", 1) for k, text in enumerate(texts)], DOCS)
    rows = sorted(judge_quality(docs, model).collect(), key=lambda row: row.doc_id)
    assert [row.kept for row in rows] == [True] * 120 + [False] * 6
    assert [row.reason for row in rows[-3:]] == ["few words"] * 3 and rows[-1].base_failed
    assert not rows[121].base_failed and not rows[122].base_failed
    assert judge_quality(docs.limit(0), model).count() == 0
