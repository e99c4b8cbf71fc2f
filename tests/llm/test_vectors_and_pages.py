"""Neighbour search against brute force, and text extraction from made-up pages."""

from __future__ import annotations

import numpy as np

from feedlens.llm.neighbours import nearest_neighbours
from feedlens.llm.page_blocks import page_blocks
from feedlens.llm.site_text import extract_text, style_tree

VECTORS = "vec_id long, embedding array<float>, rank int"


def test_neighbours_reach_the_recall_and_break_ties_by_id(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(1500, 24)).astype(np.float32)
    points[700:720] = points[0]
    rows = [(i, p.tolist(), 0) for i, p in enumerate(points)]
    odd = [(2000, None, 0), (2001, [0.0] * 24, 0), (2002, [float("nan")] * 24, 0), (2003, [None] * 24, 0), (2004, [], 0)]
    table = spark.createDataFrame(rows + odd, VECTORS)
    found = nearest_neighbours(table, table.where("vec_id % 50 = 0")).toPandas()
    assert found.groupby("query_id").size().eq(20).all() and found.query_id.nunique() == 30
    hits = 0
    for query, group in found.groupby("query_id"):
        scores = points.astype(float) @ points[query].astype(float)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(len(scores)), -np.round(scores, 12)))[:20]
        hits += len(set(best) & set(group.vec_id))
        assert np.allclose(group.score, scores[group.vec_id])
    assert hits / 600 >= 0.9
    assert found[found.query_id == 0].sort_values("rank").vec_id.tolist() == list(range(700, 720))


def test_few_vectors_are_all_found(spark):
    table = spark.createDataFrame([(i, [1.0, float(i)], 0) for i in range(5)], VECTORS)
    assert nearest_neighbours(table, table).count() == 20
    assert nearest_neighbours(table.limit(0), table.limit(0)).count() == 0
    longer = table.union(table.sparkSession.createDataFrame([(9, [1.0, 2.0, 3.0], 0)], VECTORS))
    assert nearest_neighbours(longer, longer).count() == 20


def test_pages_keep_their_own_text_only(spark):
    marked = ("<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><a>Menu</a></nav>"
              "<div class='ad'>Buy</div><article><h1>A &amp; B</h1><p>One\n <b>two</b><br>three<p>Four"
              "<div class='comments'><p>First!</p></div></article><footer>End</footer>")
    plain = "<body><div>Our site since 1999</div><div><p>Text {0} a<p>Text {0} b</div><form>Name</form>"
    rows = [(0, "http://a.org/1", marked), (1, None, None), (2, "http://a.org/2", ""), (3, "no address", "a < b")]
    rows += [(10 + i, f"https://B.org:80/{i}", plain.format(i)) for i in range(8)]
    pages = spark.createDataFrame([(*row, "x") for row in rows], "page_id long, url string, html string, text string")
    texts = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert texts[0] == "A & B\nOne two three\nFour"
    assert texts[1] == texts[2] == "" and texts[3] == "a < b"
    assert [texts[10 + i] for i in range(8)] == [f"Text {i} a\nText {i} b" for i in range(8)]
    assert extract_text(pages.limit(0)).count() == 0


def test_importance_tells_slogans_from_texts(spark):
    pages = spark.createDataFrame([("s", f"<div>Same</div><p>Own {i}</p>") for i in range(9)], "site string, html string")
    paths = {block.text[:3]: block.path for block in page_blocks("<div>Same</div><p>Own 1</p>")}
    importance = {r.path: r.importance for r in style_tree(pages).collect()}
    assert importance[paths["Sam"]] < 0.05 and importance[paths["Own"]] > 0.8


def test_notices_within_articles_are_removed_and_copied_articles_stay(spark):
    # Invented pages: one site repeats a slogan in each article, the other holds copies of one article.
    page = "<article><h1>Title {0}</h1><p>Own text {0}</p><div class='tagline'>News since 1999</div></article>"
    rows = [(i, f"http://a.org/{i}", page.format(i)) for i in range(8)]
    rows += [(10 + i, f"http://b.org/{i}", page.format("of all")) for i in range(8)]
    texts = {r.page_id: r.text for r in extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [texts[i] for i in range(8)] == [f"Title {i}\nOwn text {i}" for i in range(8)]
    assert {texts[10 + i] for i in range(8)} == {"Title of all\nOwn text of all\nNews since 1999"}


def test_names_that_tell_an_articles_subject_do_not_remove_it():
    # Invented page.
    blocks = page_blocks("<article><h2 id='social-impact'>Impact</h2><section id='related-work' class='search-methods'>Work"
                         "</section><div class='wide ad'>Buy</div><div role=form>Name</div><ol class='comment-list'><li>First!"
                         "</ol></article><div class='social-links'>Follow</div>")
    assert [block.text for block in blocks if not block.apart] == ["Impact", "Work"]


def test_articles_in_frames_and_beside_teasers(spark):
    # Invented pages.
    framed = ("<div class='layout has-sidebar'><article><h1>Title</h1><p>Text</p></article><div class='sidebar'><p>Links</p></div>"
              "<div class='related-posts'><article><p>Teaser</p></article></div></div>")
    beside = ("<main><article><p>Text</p></article><div class='related-posts'><article><p>Teaser</p></article><p>More</p></div>"
              "</main>")
    plain = "<div id='has-menu'><main><section id='related-work'><p>Text</p></section><aside>Links</aside></main></div>"
    slogan = "<article id='post-{0}' class='post'><p data-n='{0}'>Own {0}</p><div class='tagline'>News since 1999</div></article>"
    rows = [(i, f"http://{i}.org", page) for i, page in enumerate((framed, beside, plain))]
    rows += [(10 + i, f"http://a.org/{i}", slogan.format(i)) for i in range(8)]
    texts = {r.page_id: r.text for r in extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [texts[i] for i in range(3)] == ["Title\nText", "Text", "Text"]
    assert [texts[10 + i] for i in range(8)] == [f"Own {i}" for i in range(8)]
