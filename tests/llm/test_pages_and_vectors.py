"""Operators on web pages and on vectors, against expected texts and brute force."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from opencatalog.llm import main_text, url_filter, vector_join, vector_search
from opencatalog.llm.url_filter import Rule

STORY = "A long paragraph of the story, with text. And more of it, as stories have."


@pytest.mark.parametrize(
    "html, text",
    [
        (None, ""),
        ("", ""),
        ("just text", "just text"),
        ("<p>a<p>b <span class='ad'>buy</span>c &lt; d", "a b c < d"),
        ("<title>t</title><script>var x = '<p>no</p>';</script><p>x<b>y</b>z<br>w", "xyz w"),
        (
            "<body><nav><a>Home</a></nav><article><header><h1>T &amp; U</h1></header><p>One\n  two, three.</p>"
            "<ul><li>a<li>b</ul><section id='comments'><p>Me, too. Me, three.</p></section></article>"
            "<div class='cookie-notice'>We use cookies, sorry.</div><footer>f</footer>",
            "T & U One two, three. a b",
        ),
        (
            "<body><header>Site</header><div id='sidebar'>Side, bar.</div><div class='content'><h2>Title</h2>"
            "<p>A long paragraph, with text. And more.</p><blockquote>q</blockquote></div><form>Name</form>",
            "Title A long paragraph, with text. And more. q",
        ),
        ("<head><title>x</title><body><p>Hello, world.", "Hello, world."),
        ("<p>a b</p><svg/><p>c d</p>", "a b c d"),
        (f"<div class='content has-sidebar'><p>{STORY}</p></div>", STORY),
        (f"<article class='post category-social'><p>{STORY}</p></article>", STORY),
        (f"<div class='widget'><p>{STORY}</p><div class='sidebar'>Side, bar.</div></div>", STORY),
        (f"<article><p>{STORY}</p></article><div id='comments'>" + f"<p>{STORY}</p>" * 5 + "</div>", STORY),
        ("<div class='ad'>Buy one, two, three. And more, now.</div><article><h1>Brief.</h1></article>", "Brief."),
        (
            f"<div><h1>Title</h1><p>{STORY}</p><p>{STORY}</p></div>"
            + "<article class='card'><h3>Other</h3><p>A teaser.</p></article>" * 3,
            f"Title {STORY} {STORY}",
        ),
        # Headings and lists directly in the body.
        (
            f"<body><ul><li><a>Home</a><li><a>News</a></ul><h1>Title</h1><p>{STORY}</p><h2>Part</h2><ul><li>one<li>two</ul>"
            f"<p>{STORY} {STORY}</p><table><tr><td>7</td></tr></table><div>All rights reserved</div></body>",
            f"Title {STORY} Part one two {STORY} {STORY} 7",
        ),
        # Parts of a page by their names, inside the element around the text too.
        (
            f"<div id='page'><div id='header'><p>Our site, since then.</p></div><div class='main-nav'><a>Home</a></div><h1>Title</h1>"
            f"<div class='text'><h2>Part</h2><p>{STORY}</p></div><div>See also</div><div class='user-comments'><p>{STORY}</p></div>"
            "<div class='site-footer'><p>Our address, our phone.</p></div></div>",
            f"Title Part {STORY}",
        ),
        (f"<main><div class='post-header'><h1>Title</h1><span>By me</span></div><div><p>{STORY}</p></div><div>Short.</div></main>", f"Title By me {STORY} Short."),
    ],
)
def test_main_text(html, text):
    assert main_text.main_text(html) == text


def test_broken_markup_takes_linear_time():
    for part in ("<", '<a "', "<div>a", "<script>", "</div>", "<!--", "<p class='"):
        main_text.main_text(part * 20_000)


def test_every_page_has_a_row(spark, sf):
    pages = spark.read.parquet(f"{sf}/pages.parquet").withColumnRenamed("url", "url").selectExpr("*", "'x' AS text")
    rows = main_text.extract_main_text(pages).collect()
    assert len(rows) == pages.count() and all(r.n_chars == len(r.text) > 0 for r in rows)
    assert not any("<" in r.text or "©" in r.text for r in rows)


def test_urls_are_judged_by_rule_then_list(spark):
    rules = [Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "com", "/de/")]
    urls = {
        1: ("http://WWW.Example.ORG/es/1?x#y", "www.example.org", "/es/1", "example.org/es/", "block"),
        2: ("https://example.org/en/1", "example.org", "/en/1", "org/", "allow"),
        3: ("https://notexample.org", "notexample.org", "", None, "allow"),
        4: ("http://www.bad.net/p/?utm_source=f&a=1#top", "www.bad.net", "/p/", None, "block"),
        5: ("http://bad.net/q", "bad.net", "/q", None, "allow"),
        6: (None, "", "", None, "allow"),
        7: ("no scheme/de/", "", "", None, "allow"),
        8: ("a://b://c", "b:", "//c", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u[0], "clash") for i, u in urls.items()], "page_id int, url string, host string")
    listed = spark.createDataFrame([("https://bad.net/p?a=1",), ("https://bad.net/p?a=1",), (None,)], "url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, listed, rules).collect()}
    assert got == {i: u[1:] for i, u in urls.items()}
    assert url_filter.judge_urls(pages, listed.limit(0), rules).filter("verdict = 'block'").count() == 1


@pytest.mark.parametrize("sent_blocks", [1 << 20, 0])
def test_filter_knows_every_listed_key(spark, monkeypatch, sent_blocks):
    monkeypatch.setattr(url_filter, "SENT_BLOCKS", sent_blocks)
    keys = spark.range(5000).selectExpr("concat('k', id) AS address")
    pages = keys.selectExpr("address AS page_id", "concat('http://h.net/', address) AS url")
    rows = url_filter.judge_urls(pages, pages.filter("page_id < 'k3'"), []).collect()
    assert {r.page_id for r in rows if r.listed} == {r.page_id for r in rows if r.page_id < "k3"}


def _vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")


ODD_VECTORS = [
    (900, None, 1), (901, [0.0] * 8, 1), (902, [None] + [1.0] * 7, 1), (903, [float("nan")] + [1.0] * 7, 1),
    (904, [float("inf")] + [1.0] * 7, 1), (905, [], 1), (906, [1.0] * 8, None), (907, [1.0, 2.0], 1),
]


def test_vector_groups_against_brute_force(spark):
    drawn = np.random.default_rng(2)
    centres = drawn.normal(size=(30, 8))
    x = np.concatenate([centres, centres.repeat(12, 0) + drawn.normal(size=(360, 8)) * 0.12, centres[:5], centres[:5]])
    x = x.astype(np.float32)
    labels = drawn.integers(0, 2, len(x))
    rows = [(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(x, labels))]
    got = {r.vec_id: r for r in vector_join.near_duplicate_vectors(_vectors(spark, rows + ODD_VECTORS)).collect()}
    u = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    linked = (u @ u.T >= 0.98) & (labels[:, None] == labels)
    root = np.arange(len(x))
    for _ in range(len(x)):
        root = np.where(linked, root, len(x)).min(axis=1)
    assert [got[i].n_links for i in range(len(x))] == (linked.sum(axis=1) - 1).tolist()
    assert [got[i].component_id for i in range(len(x))] == root.tolist()
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in range(900, 908))


def test_nearest_vectors_recall(spark, sf):
    vectors = spark.read.parquet(f"{sf}/embeddings.parquet")
    rows = vectors.collect()
    x, ids = np.array([r.embedding for r in rows], float), np.array([r.vec_id for r in rows])
    got: dict[int, list] = {}
    for r in vector_search.nearest_vectors(vectors, vectors.filter("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    for q, found in got.items():
        scores = x @ x[ids == q][0]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:20]
        hits += len({int(ids[i]) for i in order} & {v for v, _ in found})
        assert [s for _, s in found] == sorted((s for _, s in found), reverse=True)
        assert all(abs(s - scores[ids == v][0]) < 1e-12 for v, s in found)
    assert len(got) == sum(ids % 20 == 0) and hits / (20 * len(got)) >= 0.9


def test_few_odd_vectors(spark):
    few = _vectors(spark, [(1, [1.0] + [0.0] * 7, 1), (2, [2.0] + [0.0] * 7, 1), (3, [2.0] + [0.0] * 7, 1)] + ODD_VECTORS)
    got = vector_search.nearest_vectors(few, few.filter("vec_id IN (1, 900)")).orderBy("rank").collect()
    assert [(r.rank, r.vec_id, r.score) for r in got][:2] == [(1, 2, 2.0), (2, 3, 2.0)]
    assert {r.vec_id for r in got} == {2, 3, 906}
    assert vector_search.nearest_vectors(few.limit(0), few).count() == 0


def test_pigeonhole_parts_cover_the_radius():
    for radius in range(257):
        parts = vector_search.substring_radii(radius)
        assert sum(p + 1 for p in parts) == radius + 1


def test_probing_finds_every_code_within_the_radius():
    drawn = np.random.default_rng(3)
    codes = drawn.integers(0, 1 << 63, (500, 4), dtype=np.uint64)
    codes[100:200] = codes[0] ^ (np.uint64(1) << drawn.integers(0, 63, (100, 4), dtype=np.uint64))
    index = vector_search.CodeIndex(codes)
    for radius in (0, 4, 15, 16, 31, 96, 130, 256):
        for code in codes[[0, 150, 300]]:
            bits = np.bitwise_count(codes ^ code).sum(axis=1)
            assert index.within(code, radius).tolist() == np.flatnonzero(bits <= radius).tolist()


def test_close_neighbours_meet_few_vectors(monkeypatch):
    """Where vectors lie in clusters of 50, a query probes few others, however many clusters there are."""
    met = []
    probe = vector_search.CodeIndex.probe
    monkeypatch.setattr(vector_search.CodeIndex, "probe", lambda *a: met.append(len(rows := probe(*a))) or rows)
    probed = []
    for clusters in (40, 160):
        drawn = np.random.default_rng(4)
        x = drawn.normal(size=(clusters, 64)).repeat(50, 0) + drawn.normal(size=(clusters * 50, 64)) * 0.05
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        extended = vector_search._extended(x, 1.0)
        codes = vector_search._codes(extended, vector_search.learn_rotations(extended))
        table = pa.table({"vec_id": np.arange(len(x)), "embedding": x.tolist(), "code": [c.tobytes() for c in codes]})
        met.clear()
        found = vector_search.search_block(table.slice(0, 40), table, 1.0, 20)
        assert all(v < 50 for v in found["vec_id"].to_pylist())
        probed.append(sum(met) / 40)
    assert probed[0] < 100 and probed[1] < 2 * probed[0], probed


def test_near_blocks_against_all_pairs(spark):
    drawn = np.random.default_rng(5)
    low = drawn.normal(size=(60, vector_join.AXES)) * 0.3
    high = low + drawn.exponential(0.1, low.shape)
    boxes = [(int(i % 2), 8, i, low[i].tolist(), high[i].tolist()) for i in range(60)]
    got = vector_join.near_blocks(spark.createDataFrame(boxes, "label int, size int, block bigint, low array<double>, high array<double>"), 0.2)
    gap = lambda i, j: np.maximum(0, np.maximum(low[i] - high[j], low[j] - high[i]))
    want = [(i, j) for i in range(60) for j in range(i, 60, 2) if (gap(i, j) ** 2).sum() <= 0.04]
    assert sorted(map(tuple, got.collect())) == want and len(want) < 900


def test_ids_of_another_type_and_repeated_queries(spark):
    few = _vectors(spark, [(i, [1.0, float(i)], 1) for i in range(5)]).withColumn("vec_id", F.col("vec_id").cast("int"))
    asked = few.filter("vec_id = 1")
    assert [r.vec_id for r in vector_search.nearest_vectors(few, asked.unionByName(asked)).orderBy("rank").collect()] == [4, 3, 2, 0]
    got = vector_join.near_duplicate_vectors(few)
    assert dict(got.dtypes)["component_id"] == "int" and got.filter("kept").count() == 3
