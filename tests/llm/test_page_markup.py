"""Page text: stray quotes, pages without a marked article, and odd tables."""

import time

PAGES = "page_id long, url string, html string, text string"  # the last one clashes with a result column


def test_quotes_open_values_only_after_an_equals_sign():
    from shelfcast.llm.html_text import page_blocks

    cases = {
        "<p title=don't>Hello</p><p>it's more</p>": ["Hello", "it's more"],
        '<p title="a > b" class=\'x>y\'>one</p><p>two</p>': ["one", "two"],
        '<p title="never closed>one</p><p>two</p>': ["one", "two"],
        "<p a = \"1\" b>one</p>5 < 6 <b>and</b> 7 > 6": ["one", "5 < 6 and 7 > 6"],
    }
    for page, texts in cases.items():
        assert [block.text for block in page_blocks(page)] == texts
    began = time.time()
    page_blocks("<a " + 'b="c" ' * 50_000)  # a tag that never ends takes no detours
    assert time.time() - began < 5


def test_pages_without_marked_articles_keep_their_text(spark):
    from shelfcast.llm.html_text import extract_main_text

    # Made-up pages: a menu, two paragraphs and a footer, none of them inside an article.
    rows = [(k, "u", f"<nav><a href=x>Home</a><a href=y>News {k}</a></nav><div><p>Story {k} began in the old harbour, where boats lay.</p>"
                     f"<p>Nobody knew how long it would last, said visitor {k * 7}.</p></div><footer>Imprint and contact {k}</footer>", "x")
            for k in range(40)]
    long = "<div>" + "<p>One more line of the story about boats in the harbour.</p>" * 3_000 + "</div><footer>Imprint</footer>"
    pages = spark.createDataFrame(rows + rows[:1] + [(90, None, long, "x"), (91, "u", None, "x"), (None, "u", "", "x")], PAGES)
    found = extract_main_text(pages)
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    texts = [(row.page_id, row.text) for row in found.collect()]
    assert len(texts) == 44
    right = sum(text == f"Story {k} began in the old harbour, where boats lay.\n\nNobody knew how long it would last, said visitor {k * 7}."
                for k, text in texts if k is not None and k < 40)
    assert right == 41
    assert dict(texts)[90].count("\n\n") == 2_999 and dict(texts)[91] == dict(texts)[None] == ""
    assert extract_main_text(pages.limit(0)).count() == 0
