"""Text operators against plain Python on small, made-up texts with odd rows."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, grams string, known int"  # the last two clash with inner names
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


def _texts(seed=3):
    """Made-up texts: copies, near copies, shared passages, nulls, blanks and a very long one."""
    rng = random.Random(seed)
    words = [a + b for a in ("ka", "lo", "Mi", "né", "Σu", "to") for b in ("ra", "si", "pun", "da", "ve")]
    line = lambda n: " ".join(rng.choice(words) for _ in range(n)) + "."
    base = ["\n".join(line(rng.randint(3, 40)) for _ in range(rng.randint(1, 6))) for _ in range(25)]
    shared = "\n".join([line(30), line(35)])
    near = [t.replace(t.split()[0], "changed", 1) for t in base[:12]]
    texts = base + base[:4] + near + [b + "\n" + shared for b in base[12:18]] + [line(20_000)]
    return texts + [None, "", " \n\t ", "one", "One TWO", "one two", "kara lo", "  spaced   out  \n\n text "]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, "x", 1) for k, text in enumerate(_texts())]
    return spark.createDataFrame(rows + rows[:2] + [(None, "no id", "x", 1)], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_groups_equal_all_pairs(docs, empty):
    from shelfcast.llm.near_duplicates import near_duplicate_groups

    texts = dict(enumerate(_texts()))
    sets = {}
    for k, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[k] = {tuple(words[i:i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))}
    group = {k: k for k in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[k]] == group[k] for k in group):
            break
    for cell in (2_000_000, 300):  # the second deals groups into many cells
        rows = near_duplicate_groups(docs, shingle_words=3, percent=85, cell_shingles=cell).collect()
        assert len(rows) == len(texts) + 3
        for row in rows:
            if row.doc_id is not None:
                assert (row.n_shingles, row.component_id, row.kept) == (
                    len(sets[row.doc_id]), group[row.doc_id], group[row.doc_id] == row.doc_id)
    assert near_duplicate_groups(empty).count() == 0


def test_benchmark_overlap_equals_scan(spark, docs, empty):
    from shelfcast.llm.decontamination import benchmark_overlap, without_benchmark_text

    texts = dict(enumerate(_texts()))
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    items = [(1, texts[3]), (2, " ".join(texts[5].split()[4:16])), (10, "one, TWO"), (11, None), (12, "!"), (1, texts[3]), (None, "out text")]
    windows = {}
    for item, text in items:
        words = split(text)
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).update([] if item is None else [str(item)])
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = benchmark_overlap(docs, benchmark).collect()
    assert len(rows) == len(texts) + 1  # repeated rows count once
    for row in rows:
        if row.doc_id is None:
            continue
        words, hit, found = split(texts[row.doc_id]), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if (window := tuple(words[i:i + size])) in windows:
                    hit.update(range(i, i + size))
                    found |= windows[window]
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert (row.n_words, row.n_hit, row.n_items, row.items_sha256) == (len(words), len(hit), len(found), digest)
    kept = without_benchmark_text(docs, benchmark)
    assert kept.columns == docs.columns
    assert kept.count() == docs.count() - sum(r.contaminated * (2 if r.doc_id in (0, 1) else 1) for r in rows)
    assert benchmark_overlap(empty, benchmark).count() == 0
    assert not benchmark_overlap(docs, benchmark.limit(0)).where("contaminated").count()


def test_repeated_passage_keeps_its_first_place(spark):
    from shelfcast.llm.line_dedup import without_repeated_lines

    a, b, c = (" ".join(f"{name}{k}" for k in range(size)) for name, size in (("a", 30), ("b", 25), ("c", 10)))
    rows = [(1, f"start\n{a}\n{b}\n{c}\nend"), (2, f"{a}\nother"), (3, f"new\n{a} \n\n{b}\n{c}\nlast"), (4, None), (5, ""),
            (6, f"{a}\n{b}"), (7, f"{c}\nshort lines stay\n{c}")]
    found = {r.doc_id: r for r in without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {k: r.text for k, r in found.items()} == {**dict(rows), 3: "new\nlast", 6: ""}
    assert found[3].deleted_lines == 4


def test_urls_follow_the_longest_rule(spark):
    from shelfcast.llm.url_rules import judge_urls

    cases = {
        "https://WWW.Example.com/en/1?x=/es/": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://a.net/es": ("a.net", "/es", None, "allow"),
        "http://a.net/es/#top": ("a.net", "/es/", "net/es/", "block"),
        "http://cheap-pills.org?u=http://a.com/": ("cheap-pills.org", "", None, "block"),
        "no address": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(k, url) for k, url in enumerate([*cases, None])], "page_id long, url string")
    rows = judge_urls(pages).collect()
    assert len(rows) == len(cases) + 1
    assert all((r.host, r.path, r.rule, r.verdict) == cases[r.url] for r in rows)


def test_unwanted_sites_are_blocked_by_category(spark):
    from shelfcast.llm.url_rules import judge_urls

    # made-up addresses
    blocked = ["http://adult.movies.org/", "http://freeporntube.net/a", "https://www.royal-poker-club.org", "http://bigcasino24.net/",
               "http://buy-meds.org/x", "http://viagra4u.net", "http://click.tracker.net/p", "http://link-farm.org/",
               "http://site.org/casino/?a=1", "http://ads.site.org/b"]
    allowed = ["http://adult-education.org/", "http://young-adult.org/", "http://ville-pornic.net/", "http://specialists.org/",
               "http://sussex.org/", "http://alphabet.org/", "http://parcel-tracking.net/", "http://headtracker.org/",
               "http://site.org/news/casino-closes", "http://site.org/?next=http://casino.org/", "http://uploads.org/"]
    pages = spark.createDataFrame(list(enumerate(blocked + allowed)), "page_id long, url string")
    assert {r.url for r in judge_urls(pages).collect() if r.verdict == "block"} == set(blocked)


def test_neighbours_equal_all_pairs(spark, monkeypatch):
    from shelfcast.llm import nearest

    monkeypatch.setattr(nearest, "CANDIDATE_ROWS", 90)  # several blocks
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(250, 12)).astype(np.float32)
    vectors[40:90] = vectors[0]  # many equal vectors, so ties
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(1000, None), (1050, [0.0] * 12), (1100, [float("nan")] * 12), (1150, [None, 1.0]), (1200, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in nearest.nearest_vectors(table, F.col("vec_id") % 50 == 0).collect()}
    wide = vectors.astype(float)
    cosine = wide @ wide.T / np.outer(*[np.linalg.norm(wide, axis=1)] * 2)
    assert len(found) == 25
    for query in range(0, 250, 50):
        order = [k for k in np.lexsort((np.arange(250), -np.round(cosine[query], 12))) if k != query][:5]
        assert [found[query, rank][0] for rank in range(1, 6)] == order
        assert np.allclose([found[query, rank][1] for rank in range(1, 6)], cosine[query, order], atol=1e-12)


def test_segments_are_maximal():
    from shelfcast.llm.toxicity import best_segments

    # +4 at word 2, +3 at word 4 (one neutral word between), +5 far away
    assert best_segments([(2, 4.0), (4, 3.0), (40, 5.0)], -1.0) == [(6.0, 2, 4), (5.0, 40, 40)]
    assert best_segments([], -1.0) == []


def test_toxicity_on_held_out_documents(spark):
    from shelfcast.llm.toxicity import fit_toxicity, score_toxicity

    rng = random.Random(1)
    rows = []
    for k in range(600):  # made-up texts; the toxic ones hold one of two invented insults
        words = [f"w{rng.choice('abcdefgh')}{rng.choice('abcdefgh')}{rng.choice('abcd')}" for _ in range(40)]
        if k % 5 == 0:
            words[rng.randrange(40)] = rng.choice(["grumbolt", "snarfling"])
        rows.append((k, " ".join(words), int(k % 5 == 0)))
    table = spark.createDataFrame(rows + [(601, None, None), (602, "", 0)], "doc_id long, text string, toxic int")
    model = fit_toxicity(table.select("doc_id", "text"), table.where("doc_id < 400").select("doc_id", "toxic"))
    scores = {r.doc_id: r.score for r in score_toxicity(table, model).collect()}
    assert all((scores[k] >= 0.7) == bool(toxic) for k, _, toxic in rows if k >= 400)
    assert scores[601] == scores[602] == 0
    assert not fit_toxicity(table, table.limit(0)).weights


def test_words_of_clean_texts_count_only_together(spark):
    from shelfcast.llm.toxicity import fit_toxicity, score_toxicity

    rng = random.Random(4)
    rows = []
    for k in range(900):  # made-up texts; one "murkel" is harmless, four of them in a row are an insult
        words = [f"w{rng.choice('abcdefgh')}{rng.choice('abcdefgh')}{rng.choice('abcd')}" for _ in range(60)]
        toxic, at = int(k % 6 == 0), rng.randrange(50)
        if toxic or k % 12 == 1:
            words[at:at + 1 + 3 * toxic] = ["murkel"] * (1 + 3 * toxic)
        rows.append((k, " ".join(words), toxic))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(table.select("doc_id", "text"), table.where("doc_id < 600").select("doc_id", "toxic"))
    scores = {r.doc_id: r.score for r in score_toxicity(table, model).collect()}
    assert all((scores[k] >= 0.7) == bool(toxic) for k, _, toxic in rows if k >= 600)


def test_article_is_found_without_its_mark(spark):
    from shelfcast.llm.html_text import extract_main_text, fit_block_labeller

    page = ("<html><head><title>T{0}</title></head><body><nav><ul><li><a href='/'>Home</a></li></ul></nav><!-- <p>no</p> -->"
            "<div class='ad'>Buy {0}</div><{1}><h1>Head {0}</h1><p>First&nbsp;&amp;\n second<br>line {0}<p>Next <b>bold</b> one"
            "</{1}><script>var a = '<p>x</p>';</script><footer>&copy; Site {0}</footer></body></html>")
    pages = spark.createDataFrame([(k, "u", page.format(k, "article")) for k in range(80)], "page_id long, url string, html string")
    network = fit_block_labeller(pages)
    odd = spark.createDataFrame([(1, "u", page.format("new", "div")), (2, None, None), (3, "u", "")], pages.schema)
    found = {r.page_id: r for r in extract_main_text(odd, network).collect()}
    assert found[1].text == "Head new\n\nFirst & second line new\n\nNext bold one"
    assert found[2].text == found[3].text == "" and found[1].n_chars == len(found[1].text)


def test_ends_of_long_pages_are_learnt(spark):
    from shelfcast.llm.html_text import extract_main_text, fit_block_labeller

    # made-up pages: a long article, then comments in elements that occur nowhere else
    story = "".join(f"<p>Part {k} of the story</p>" for k in range(60))
    page = "<html><body><{0}>" + story + "</{0}>" + "<section><dl><dd>Reader says hello</dd></dl></section>" * 20 + "</body></html>"
    pages = spark.createDataFrame([(k, "u", page.format("article")) for k in range(20)], "page_id long, url string, html string")
    plain = spark.createDataFrame([(1, "u", page.format("div"))], pages.schema)
    text = extract_main_text(plain, fit_block_labeller(pages)).first().text
    assert text.count("story") == 60 and "Reader" not in text


def _odd_texts():
    rng = random.Random(2)
    parts = ["a", "Word", ".", ",", "..", "\n", "\n\n", " ", "  ", "'s", "!", "é", "́", "\t", " ", "12", "日本", "<|endoftext|>", "İ", "😀"]
    return ["".join(rng.choice(parts) for _ in range(rng.randrange(14))) for _ in range(3000)] + [t or "" for t in _texts()]


@pytest.mark.skipif(not TOKENIZERS, reason="no vocabulary files")
def test_encoders_equal_the_model(monkeypatch):
    from shelfcast.llm import chunked_bpe
    from shelfcast.llm.encoding import WordEncoder, model_text

    texts = _odd_texts()
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        encoder = WordEncoder(model_text(os.path.join(TOKENIZERS, name)))
        expected = [e.ids for e in encoder.model.encode_batch(texts, add_special_tokens=False)]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == expected
    monkeypatch.setattr(chunked_bpe, "CUT_MASK", np.uint32(3))  # cuts everywhere
    chunks = chunked_bpe.ChunkEncoder(model_text(os.path.join(TOKENIZERS, "byte_bpe_50k.json")))
    assert [chunks.encode(text) for text in texts] == expected
    assert [chunks.decode(ids) for ids in expected] == texts


@pytest.mark.skipif(not TOKENIZERS, reason="no vocabulary files")
def test_token_table_and_counts(spark, docs, empty, tmp_path):
    from shelfcast.llm.encoding import WordEncoder, model_text
    from shelfcast.llm.token_counts import section_token_counts
    from shelfcast.llm.token_table import read_token_table, token_checksums, write_token_table

    model = model_text(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    encoder, start = WordEncoder(model).model, 0
    write_token_table(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), str(tmp_path / "table"), model, end_id=2)
    rows = token_checksums(read_token_table(spark, str(tmp_path / "table"))).orderBy("doc_id").collect()
    for row, text in zip(rows, _texts(), strict=True):
        ids = encoder.encode(text or "").ids + [2]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    counts = section_token_counts(docs, model).groupBy("doc_id").agg(F.sum("n_tokens").alias("n"), F.count("*").alias("lines"))
    for row in counts.where("doc_id > 1").collect():
        text = _texts()[row.doc_id] or ""
        assert (row.n, row.lines) == (len(encoder.encode(text).ids), text.count("\n") + 1)
    assert section_token_counts(empty, model).count() == 0
