"""Near vectors against all pairs, and article texts against pages of known content."""

from __future__ import annotations

import time

import numpy as np

from tablewright.llm.html_wrappers import align, extract_main_text, fold, learn_wrappers, parse
from tablewright.llm.vector_dedup import LEAF_VECTORS, OVERLAP, TREES, grow_tree, near_vectors


def test_near_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(60, 16))
    x = np.concatenate([c + s * rng.normal(size=(40, 16)) for c, s in zip(centres, np.linspace(0.02, 0.6, 60), strict=True)])
    x = np.concatenate([x, np.repeat(x[:1], 50, axis=0), 3 * x[5:6]]).astype(np.float32)
    rows: list = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [1.0]), (9004, [None] * 16), (None, x[0].tolist())]
    found = {r["vec_id"]: r for r in near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"), leaf_size=100).collect()}
    assert len(found) == len(rows)
    u = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = u @ u.T >= 0.9
    counts = near.sum(1) - 1
    assert sum(found[i]["n_links"] for i in range(len(x))) >= 0.98 * counts.sum()
    assert all(found[i]["n_links"] <= counts[i] for i in range(len(x)))
    assert found[0]["component_id"] == 0
    assert all(found[i]["component_id"] == 0 for i in range(2400, 2450))
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for i, r in found.items() if i is not None)
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(9000, 9005))
    assert near_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0


def test_leaves_stay_small_and_keep_near_pairs_for_a_billion_vectors():
    """Trees fitted for a billion vectors: few copies of each, and most pairs at cosine 0.9 share a leaf."""
    rng = np.random.default_rng(5)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    sample, a = unit(rng.normal(size=(20_000, 64))), unit(rng.normal(size=(1_000, 64)))
    across = rng.normal(size=a.shape)
    b = 0.905 * a + np.sqrt(1 - 0.905**2) * unit(across - (across * a).sum(1, keepdims=True) * a)
    copies, together = 0, np.zeros(len(a), bool)
    for seed in range(TREES):
        tree = grow_tree(sample, LEAF_VECTORS * len(sample) / 1e9, OVERLAP, seed)
        (row, leaf), (other, met) = tree.leaves(a), tree.leaves(b)
        copies += len(row) / len(a)
        together[[i for i, _ in set(zip(row, leaf)) & set(zip(other, met))]] = True
    print(copies, together.mean())
    assert copies < 500
    assert together.mean() >= 0.9


def test_repeats_fold_and_missing_nodes_become_optional():
    node = lambda name: [name, False, False, []]
    assert fold([node("h1"), node("p"), node("p"), node("p")]) == [node("h1"), ["p", False, True, []]]
    terms = fold([node(x) for x in ("dt", "dd") * 3])
    assert terms == [["()", False, True, [node("dt"), node("dd")]]]
    assert align([node("h1"), node("p")], [node("p"), node("ul")]) == [["h1", True, False, []], node("p"), ["ul", True, False, []]]


def test_unclosed_and_raw_elements():
    page = '<body><p>a <b>b<br>c<p>d &lt; e<script>if (x < y) "<p>no"</script><!-- <p>no --><ul><li>f<li>g</ul>'
    assert [text for _, text, _ in parse(page)[1]] == ["a b c", "d < e", "f", "g"]


ARTICLE = """<html><head><title>t</title></head><body><header>Site</header><nav><a href=x>Menu</a></nav>
<div class="cookie-notice">We use cookies</div><article><h1>Title {i}</h1><p>First &amp; <i>best</i>
  text {i}.<p>Second</p><div class="share">Share</div></article><div id="comments"><p>Nice!</p></div><footer>(c)</footer></body>"""
PLAIN = """<body><div class=top><a href=1>Home</a> <a href=2>About</a></div><div class=content><p>Story {i} goes</p><p>on &eacute; {i}</p></div>
<form>Mail <input></form><div class=legal>All rights reserved</div></body>"""


def test_articles_of_two_templates(spark):
    rows = [(i, f"https://A.example:80/{i}", ARTICLE.replace("{i}", str(i))) for i in range(30)]
    rows += [(100 + i, f"http://b.example/{i}", PLAIN.replace("{i}", str(i))) for i in range(30)]
    rows += [(200, None, None), (201, "http://a.example", ""), (202, "no url", "just text")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(4)
    found = {r["page_id"]: r["text"] for r in extract_main_text(pages).collect()}
    assert len(found) == len(rows)
    for i in range(30):
        assert found[i] == f"Title {i} First & best text {i}. Second"
        assert found[100 + i] == f"Story {i} goes on é {i}"
    assert (found[200], found[201], found[202]) == ("", "", "just text")
    assert extract_main_text(pages.limit(0)).count() == 0


def texts_of(spark, pages: list[tuple[str, str]]) -> list[str]:
    rows = [(i, *page) for i, page in enumerate(pages)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string").repartition(3)).collect()
    return [r["text"] for r in sorted(found, key=lambda r: r["page_id"])]


def test_repeated_notices_beside_paragraphs_are_left_out(spark):
    """A notice without any name, in the same kind of element as the article's own paragraphs."""
    page = "<body><p>Read our terms.</p><p>News {i} Body {i}</p><p>End {i}</p></body>"
    assert texts_of(spark, [("http://a.example/", page.replace("{i}", str(i))) for i in range(20)]) == [f"News {i} Body {i} End {i}" for i in range(20)]


def test_slots_of_one_kind_are_told_apart_by_position(spark):
    page = "<body><ul><li><a href=x>Topic {i}</a></ul><h1>News {i}</h1><ul><li>First fact {i}</ul></body>"
    assert texts_of(spark, [("http://a.example/", page.replace("{i}", str(i))) for i in range(20)]) == [f"News {i} First fact {i}" for i in range(20)]


def test_pages_of_an_older_template_keep_their_text(spark):
    """Some pages of a host have an article element, others have none."""
    pages = [(url, f"<body><article><p>New {i}</p></article><p>Beside {i}</p></body>" if i % 2 else f"<body><div><p>Old {i}</p></div></body>") for url in ("http://a.example/", "none") for i in range(20)]
    assert texts_of(spark, pages) == [f"New {i}" if i % 2 else f"Old {i}" for _ in range(2) for i in range(20)]


def test_names_of_layout_containers_do_not_empty_pages(spark):
    page = """<body><div class="site has-comments"><div class="content no-sidebar"><h1>News {i}</h1><p>A long enough story {i}</p></div>
<div class="sidebar"><p>Aside {i}</p></div></div></body>"""
    assert texts_of(spark, [("http://a.example/", page.replace("{i}", str(i))) for i in range(20)]) == [f"News {i} A long enough story {i}" for i in range(20)]


def test_quotes_count_only_where_a_value_begins():
    page = """<p title=don't>Hello</p><p>it isn't lost</p><p data-x='a>b' class="c > d">end</p><p title = "x">last</p>"""
    assert [text for _, text, _ in parse(page)[1]] == ["Hello", "it isn't lost", "end", "last"]


def test_odd_markup_takes_linear_time():
    began = time.process_time()
    for page in ("<a " * 100_000, "<a " * 100_000 + ">text", "<a x='" * 100_000, "<p>" * 100_000 + "text", "<i>" * 100_000, "</b>" * 100_000, "<div>" * 50_000 + "</p>" * 50_000):
        parse(page)
    assert time.process_time() - began < 7


def test_deeply_nested_pages_keep_their_text(spark):
    deep = "<body>" + "<div>" * 5000 + "<p>Deep {i}</p>" + "</div>" * 5000 + "<p>After {i}</p></body>"
    assert texts_of(spark, [("http://a.example/", deep.replace("{i}", str(i))) for i in range(4)]) == [f"Deep {i} After {i}" for i in range(4)]


def test_a_host_spread_over_many_tasks(spark):
    rows = [(i, "http://a.example/", ARTICLE.replace("{i}", str(i))) for i in range(80)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string").repartition(40)
    wrappers = learn_wrappers(pages.selectExpr("'a' host", "html", "cast(array() as array<bigint>) constants"))
    assert wrappers.count() == 1
    assert {r["page_id"]: r["text"] for r in extract_main_text(pages).collect()} == {i: f"Title {i} First & best text {i}. Second" for i in range(80)}
