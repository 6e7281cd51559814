"""Spelling groups against plain Python that tries every edit."""

import random
import re
from collections import Counter

DOCS = "doc_id long, text string, n long, form string"  # the last two clash with result columns


def _plain(texts, dominance=10):
    counts = Counter()
    for text in texts:
        counts.update(re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    words = {word: n for word, n in counts.items() if len(word) >= 7 and n >= 2}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return any(long[:k] + long[k + 1:] == short for k in range(len(long))) and len(long) == len(short) + 1

    around = {a: [b for b in words if near(a, b)] for a in words}
    form = {a: min(bs, key=lambda b: (-words[b], b)) for a, bs in around.items() if bs}
    form = {a: b for a, b in form.items() if words[b] >= dominance * words[a]}
    rows = set()
    for word, n in words.items():
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, n, len(around[word]), words.get(form.get(word))))
    return rows


def test_groups_equal_all_pairs(spark):
    from shelfcast.llm.spelling import group_spellings

    rng = random.Random(5)
    stems = ["".join(rng.choice(["na", "ló", "Si", "ram", "te", "ÿk"]) for _ in range(rng.randint(3, 6))) for _ in range(12)]
    words = []
    for stem in stems:
        words += [stem] * rng.choice([2, 30, 200])
        for _ in range(8):
            at = rng.randrange(len(stem))
            words += [stem[:at] + rng.choice(["", "a", "xy"[:1]]) + stem[at + rng.choice([0, 1]):]] * rng.choice([1, 2, 3])
    # A chain of forms, each ten times as frequent as the one before, and a very long word with a typing error.
    words += ["abcdefgh"] * 2 + ["abcdefgi"] * 20 + ["abcdefji"] * 200 + ["abcdekji"] * 2000 + ["v" * 9000] * 2 + ["v" * 8999] * 20
    rng.shuffle(words)
    texts = [" ".join(words[k:k + 40]) for k in range(0, len(words), 40)] + [None, "", "short × ÷", "1234567"]
    docs = spark.createDataFrame([(k, text, 1, "x") for k, text in enumerate(texts)] + [(None, "abcdefgh", 1, "x")] * 2, DOCS)
    expected = _plain(texts + ["abcdefgh"] * 2)
    assert any(root != form and form for _, form, root, *_ in expected)
    for tile in (1_000, 3):  # the second cuts every meeting into many tiles
        found = group_spellings(docs, tile_words=tile)
        assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        rows = [tuple(row) for row in found.collect()]
        assert len(rows) == len(expected) and set(rows) == expected


def test_no_texts_no_words(spark):
    from shelfcast.llm.spelling import group_spellings

    assert group_spellings(spark.createDataFrame([], DOCS)).count() == 0
