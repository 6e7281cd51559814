"""The prefix tree against plain Python over made-up chats."""

import hashlib
import random

TURNS = "conv_id long, turn long, role string, text string, depth int, node string"  # the last two clash with inner names


def _plain(chats):
    """All rows by their definition: every beginning, and who goes on from it."""
    members = {}
    for conv, chat in chats.items():
        for depth in range(len(chat) + 1):
            members.setdefault(tuple(chat[:depth]), []).append(conv)
    below = {path: [p for p in members if p[:len(path)] == path] for path in members}
    leaf = {path: len(below[path]) == 1 for path in members}
    rows = set()
    for path, convs in members.items():
        ends = ",".join(map(str, sorted(c for c in convs if len(chats[c]) == len(path))))
        rows.add((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs),
                  sum(len(p) == len(path) + 1 for p in below[path]), sum(leaf[p] for p in below[path]),
                  sum((len(members[p]) - 1) * len(p[-1][1]) for p in below[path] if p), hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_tree_equals_plain_python(spark):
    from shelfcast.llm.prefix_trie import prefix_trie

    rng = random.Random(2)
    chats = {}
    for conv in range(250):
        start = rng.choice([*chats.values()] or [[]])
        chats[conv * 5000 - 20000] = start[:rng.randint(0, 6)] + [(rng.choice(["user", ""]), rng.choice(["hi", "", "née", "ok then"]))
                                                               for _ in range(rng.randint(0, 3))]
    long = [("user", f"turn {k}") for k in range(120)]
    chats |= {10**12 + k: long[:40 * (k % 4)] for k in range(12)}
    rows = [(conv, None if k == 0 else k, role or None, text or None, 1, "x") for conv, chat in chats.items()
            for k, (role, text) in enumerate(chat)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "nobody's", 1, "x")], TURNS)
    ids = spark.createDataFrame([(conv,) for conv in chats], "conv_id long")
    expected = _plain(chats)
    for chunk in (20_000, 40):  # the second peels in several rounds
        found = [tuple(row) for row in prefix_trie(turns, ids, chunk_paths=chunk).collect()]
        assert len(found) == len(expected) and set(found) == expected


def test_common_conversation_and_repeated_rows(spark):
    from shelfcast.llm.prefix_trie import prefix_trie

    # 20,000 equal chats span several pieces of ids; a repeated row is a repeated turn.
    many = spark.range(20_000).selectExpr("id as conv_id", "0L as turn", "'user' as role", "'hello' as text")
    twice = spark.createDataFrame([(30_000, 0, "user", "hello")] * 2, many.schema)
    found = {row.depth: row for row in prefix_trie(many.union(twice)).collect()}
    assert [(found[d].n_convs, found[d].conv_id, found[d].saved_tokens) for d in range(3)] == [
        (20_001, 0, 100_000), (20_001, 0, 100_000), (1, 30_000, 0)]
    assert found[1].ends_sha256 == hashlib.sha256(",".join(map(str, range(20_000))).encode()).hexdigest()


def test_no_conversations(spark):
    from shelfcast.llm.prefix_trie import prefix_trie

    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
