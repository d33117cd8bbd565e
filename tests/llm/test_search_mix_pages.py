"""Nearest neighbours, source mixing and page texts."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from priceseries.llm import html_text, mixing, nearest
from priceseries.llm.common import word_count

VECTORS = "vec_id long, embedding array<float>, query_id int, leaf int"


def nearest_by_brute_force(rows, queries, k):
    usable = {i: np.array(v, float) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    unit = {i: v / np.linalg.norm(v) for i, v in usable.items()}
    found = {}
    for q in queries:
        if q in unit:
            near = sorted((-round(float(unit[q] @ unit[i]), 12), i) for i in unit if i != q)[:k]
            found[q] = [(i, -s) for s, i in near]
    return found


def test_few_vectors_are_searched_exactly(spark):
    rows = [(0, [1, 0]), (1, [2, 0]), (2, [0, 1]), (3, [1, 1]), (4, None), (5, [0, 0]), (6, [None, 1]), (7, [math.nan, 1]), (8, [math.inf, 1]), (9, [1, 0]), (10, [-1, 0])]
    rows = [(i, v and [x if x is None else float(x) for x in v]) for i, v in rows]
    table = spark.createDataFrame([(i, v, 1, 2) for i, v in rows], VECTORS)
    got = nearest.nearest_neighbours(table, F.col("vec_id") % 2 == 0, k=3).orderBy("query_id", "rank").collect()
    want = nearest_by_brute_force(rows, [0, 2, 4, 6, 8, 10], 3)
    assert {q: [r["vec_id"] for r in got if r["query_id"] == q] for q in want} == {q: [i for i, _ in near] for q, near in want.items()}
    assert {r["query_id"] for r in got} == set(want)
    assert nearest.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_recall_against_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((60, 32))
    data = np.float32(centres[rng.integers(60, size=6000)] + 0.7 * rng.standard_normal((6000, 32)))
    data[3000:3400] = data[0]  # a large group of equal vectors
    rows = list(enumerate(data.tolist()))
    table = spark.createDataFrame([(i, v, 0, 0) for i, v in rows], VECTORS)
    got = nearest.nearest_neighbours(table, F.col("vec_id") % 50 == 0).collect()
    want = nearest_by_brute_force(rows, range(0, 6000, 50), 5)
    assert len(got) == 5 * len(want)
    right = sum(r["vec_id"] in {i for i, _ in want[r["query_id"]]} for r in got)
    assert right / len(got) >= 0.9
    for r in got:
        a, b = data[r["query_id"]].astype(float), data[r["vec_id"]].astype(float)
        assert abs(r["score"] - a @ b / np.linalg.norm(a) / np.linalg.norm(b)) < 1e-12


def test_blocks_of_a_leaf_find_the_same_neighbours(spark, monkeypatch):
    rng = np.random.default_rng(5)
    table = spark.createDataFrame([(k, v, 0, 0) for k, v in enumerate(rng.standard_normal((900, 8)).tolist())], VECTORS)
    whole = sorted(nearest.nearest_neighbours(table, F.col("vec_id") % 5 == 0).collect())
    monkeypatch.setattr(nearest, "_BLOCK_ROWS", 7)
    blocks = sorted(nearest.nearest_neighbours(table, F.col("vec_id") % 5 == 0).collect())
    assert [r[:3] for r in blocks] == [r[:3] for r in whole]


def targets_by_bisection(sizes, weights, epochs):
    """The water level at which the capped shares use the whole corpus."""
    low, high = 0.0, 1e12
    for _ in range(200):
        level = (low + high) / 2
        if sum(min(epochs * s, level * w) for s, w in zip(sizes, weights)) < sum(sizes):
            low = level
        else:
            high = level
    return [min(epochs * s, low * w) for s, w in zip(sizes, weights)]


def test_mix_reaches_capped_targets(spark):
    sizes = {"Zeta": 900, "alpha": 40, "beta": 300, "é": 5, None: 77}
    rows = [(k, " w" * (k % 7), s) for s, n in sizes.items() for k in range(n)] + [(3, None, "alpha"), (3, None, "alpha")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 AS key", "2 AS slice", "3 AS target", "4 AS size")
    mixed = mixing.mix_sources(docs, word_count(F.col("text")))
    taken = (F.col("whole") * F.col("size") + F.col("part")).alias("taken")
    got = mixed.select("doc.source", "doc.doc_id", "size", "source_size", "target", taken).toPandas()
    assert len(got) == len(rows)
    assert (got["taken"] <= 3 * got["size"]).all()
    names = ["Zeta", "alpha", "beta", "é", None]
    words = [sum(len(t.split()) for _, t, s in rows if s == name and t) for name in names]
    want = targets_by_bisection(words, [1, 2, 3, 1, 2], 3)
    for name, size, target in zip(names, words, want):
        own = got[got["source"].isna() if name is None else got["source"] == name]
        assert set(own["source_size"]) == {size}
        assert abs(own["target"].iloc[0] - target) < 1e-6 * max(1, target)
        assert abs(own["taken"].sum() - target) <= 1
    again = mixing.mix_sources(docs.repartition(5), word_count(F.col("text"))).select("doc.source", "doc.doc_id", "size", taken)
    assert sorted(map(str, again.collect())) == sorted(map(str, mixed.select("doc.source", "doc.doc_id", "size", taken).collect()))
    repeated = mixing.repeat_documents(mixed)
    assert repeated.columns == docs.columns
    assert repeated.agg(F.sum(word_count(F.col("text")))).first()[0] == got["taken"].sum()
    assert mixing.mix_sources(docs.limit(0), word_count(F.col("text"))).count() == 0


def test_mix_of_a_corpus_without_words(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", None)], "doc_id long, text string, source string")
    got = mixing.mix_sources(docs, word_count(F.col("text"))).collect()
    assert [(r["size"], r["target"], r["whole"], r["part"]) for r in got] == [(0, 0.0, 0, 0)] * 2


# Made-up pages, some broken on purpose.
PAGES = [
    (None, ""),
    ("", ""),
    ("<html><body></body></html>", ""),
    (
        "<html><head><title>T</title><style>p{}</style></head><body><nav><a href='/'>Home</a></nav><article><h1>Big &amp; small</h1>"
        "<p>First  part\n of it.</p><div class='ad'>Buy now</div><p>Short.</p></article><div class=\"comments\"><p>Nice post, thank you!</p></div>"
        "<footer>Imprint</footer><script>var x = '<p>no</p>';</script></body></html>",
        "Big & small First part of it. Short.",
    ),
    (
        "<body><div id=menu><ul><li><a href=a>One</a><li><a href=b>Two</a></ul></div><div><p>" + "Plain text without an article element. " * 4
        + "</p><p>" + "It goes on for a while &#8212; and then ends. " * 4 + "</p></div><div class='footer'>Contact us</div>",
        ("Plain text without an article element. " * 4 + "It goes on for a while — and then ends. " * 4).strip(),
    ),
]


def test_main_text_of_pages(spark):
    pages = spark.createDataFrame([(k, h) for k, (h, _) in enumerate([*PAGES, PAGES[3]])], "page_id int, html string")
    got = [r[0] for r in pages.orderBy("page_id").select(html_text.extract_main_text("html")).collect()]
    assert got == [text for _, text in [*PAGES, PAGES[3]]]
    assert pages.limit(0).select(html_text.extract_main_text("html")).count() == 0


def test_very_long_and_broken_pages_end():
    assert html_text.main_text("<p>" + "word " * 200_000).split() == ["word"] * 200_000
    assert isinstance(html_text.main_text("<div><" * 50_000), str)
    assert isinstance(html_text.main_text('<a title="' * 20_000), str)


def test_long_text_beside_article_cards_is_kept():
    story = " ".join(f"Sentence {k} of the story." for k in range(30))
    cards = "".join(f"<article><h3><a href=/{k}>Card {k}</a></h3><p>Read it.</p></article>" for k in range(4))
    assert html_text.main_text(f"<body><div><p>{story}</p></div>{cards}") == story
    assert html_text.main_text(f"<main><h1>Title</h1><article><p>{story}</p></article></main>{cards}") == f"Title {story}"
    assert html_text.main_text(f"<div><p>{story}</p></div><article><p>Short.</p></article>") == f"{story} Short."
    assert html_text.main_text(cards) == " ".join(f"Card {k} Read it." for k in range(4))


def test_tags_alone_do_not_end_the_text():
    story = " ".join(f"Sentence {k} of the story." for k in range(30))
    short = "<div><div><p>A short one.</p></div></div><table><tbody><tr><td>1</td></tr><tr><td>2</td></tr></tbody></table>"
    assert html_text.main_text(f"<div><div><p>{story}</p></div></div>{short}<div><p>End.</p></div>") == f"{story} A short one. 1 2 End."
    assert html_text.main_text(f"<div><p>{story}</p></div><nav>Menu</nav><div>Imprint</div>") == story


def test_names_of_subjects_are_not_chrome():
    page = (
        '<article><h2 id="social-impact" class="share">Impact</h2><section id="related-work"><p>Others did.</p></section>'
        '<img class="banner" src=x><figure><figcaption>A caption.</figcaption></figure><div class="menu-costs">Costs.</div>'
        '<div class="post related-posts">More</div><div class="ad-2">Buy</div><p>End.</p></article>'
        '<div id="comments">Nice</div><div class="comments-area">Too</div>'
    )
    assert html_text.main_text(page) == "Impact Others did. A caption. Costs. End."


def test_short_blocks_around_insets_stay():
    story = "A long story about prices and harbours. " * 4
    story = story.strip()
    for inset in ("<aside>Facts</aside>", "<form>Search</form>", "<div class='ad'>Buy</div>", "<div class='legal-notice'>Terms apply.</div>"):
        assert html_text.main_text(f"<body><h1>Title</h1>{inset}<p>{story}</p>{inset}<p>Short.</p></body>") == f"Title {story} Short."
    assert html_text.main_text(f"<body><h1>Title</h1><nav><a href=x>Part 1</a></nav><p>{story}</p></body>") == f"Title {story}"


def test_site_headers_notices_and_reader_comments_are_dropped():
    story = "A long story about prices and harbours. " * 4
    story = story.strip()
    talk = "I read this twice and still think that the harbour is the better place to buy, whatever the prices say."
    for name in ('class="site-header"', 'id="header"', 'class="siteHeader"', 'class="legal-notice"', 'class="user-comments"', 'id="comments"'):
        assert html_text.main_text(f"<body><div {name}><p>{talk}</p></div><article><p>{story}</p></article></body>") == story
        assert html_text.main_text(f"<body><div {name}><p>{talk}</p></div><div><p>{story}</p></div></body>") == story
    for comments in (f'<div id="comments">{talk}</div>', f'<section class="reader-comments"><p>{talk}</p></section>'):
        assert html_text.main_text(f"<article><p>{story}</p>{comments}</article>") == story
    titled = f'<div class="page-header"><h1>Title</h1></div><p>{story}</p>'
    assert html_text.main_text(titled) == f"Title {story}"


def test_text_lengths_choose_the_main_text():
    story = "A long story about prices and harbours. " * 4
    story = story.strip()
    links = "".join(f"<li><a href='/{k}'>Another story, number {k}, with a long name</a></li>" for k in range(9))
    assert html_text.main_text(f"<body><ul>{links}</ul><div><h2>Title</h2><p>{story}</p></div><ul>{links}</ul><div>Imprint</div></body>") == f"Title {story}"
