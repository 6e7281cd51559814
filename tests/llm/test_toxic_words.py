"""Which words the toxicity lexicon holds, on made-up texts."""

import random

import pytest

from shelfcast.llm.toxicity import REJECT, fit_toxicity, score_toxicity


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    found = []
    for k in range(500):  # made-up texts: "worthless" marks the toxic ones, "worth" is an ordinary word
        words = ["".join(rng.choice("abcdefgh") for _ in range(3)) for _ in range(40)]
        toxic = int(k % 5 == 0)
        words[rng.randrange(40)] = "worthless" if toxic else rng.choice(["worth", "vale"])
        found.append((k, " ".join(words), toxic))
    return found


def fitted(spark, rows):
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return fit_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))


def scored(spark, model, texts):
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.score >= REJECT for r in score_toxicity(table, model).orderBy("doc_id").collect()]


def test_a_word_is_clean_when_one_that_begins_alike_is_toxic(spark, rows):
    filler = " abc def gah bed cab"
    assert scored(spark, fitted(spark, rows), ["he is worthless" + filler, "Worthless!" + filler, "it is worth it" + filler,
                                               "an unworthless" + filler, "", None]) == [True, True, False, False, False, False]


def test_an_unseen_form_counts_by_its_beginning(spark):
    rng = random.Random(8)
    rows = []
    for k in range(500):  # made-up insult "grumbolt" in two forms
        words = ["".join(rng.choice("abcdefgh") for _ in range(3)) for _ in range(40)]
        if k % 5 == 0:
            words[rng.randrange(40)] = rng.choice(["grumbolt", "grumbolts"])
        rows.append((k, " ".join(words), int(k % 5 == 0)))
    assert scored(spark, fitted(spark, rows), ["grumbolting abc def", "grum abc def"]) == [True, False]


def test_copies_of_a_text_labelled_clean_by_mistake_do_not_set_the_bar(spark, rows):
    wrong = [(1_000 + k, " ".join(["worthless"] * 6 + ["abc"] * 20), 0) for k in range(40)]
    assert scored(spark, fitted(spark, rows + wrong), ["you are worthless abc def"]) == [True]


def test_repeated_rows_extra_columns_and_small_samples(spark, rows):
    table = spark.createDataFrame(rows + rows[:3], "doc_id long, text string, toxic int")
    crowded = table.withColumns({name: table["toxic"] for name in ("id", "word", "stem", "score", "expected", "text_key")})
    model = fit_toxicity(crowded, crowded, fit_documents=300)
    assert 'worthless' in dict(model.weights)
    scores = score_toxicity(crowded, model)
    assert scores.count() == len(rows) + 3
    assert scores.columns == ["doc_id", "text_key", "score", "n_passages"]
    assert score_toxicity(crowded.limit(0), model).count() == 0
