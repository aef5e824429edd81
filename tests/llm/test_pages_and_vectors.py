"""Web pages and vectors: archives read back, main texts of made-up pages, and
links compared with all pairs."""

from __future__ import annotations

import base64
import hashlib
import math
import random

import numpy as np

from creditlens.llm import web_archive
from creditlens.llm.components import connected_components
from creditlens.llm.embedding_duplicates import embedding_duplicates
from creditlens.llm.main_text import main_texts, shared_lines
from creditlens.llm.web_archive import LoserTree, archive_pages


def test_archives_hold_every_page(spark):
    rows = [(1, "http://b.org/x", "<p>é</p>"), (2, "http://a.org/2?q=1", "same"), (3, "https://www.a.org/1", "same"),
            (4, None, None), (5, "http://a.org/2?q=1\r\nX: y", ""), (6, "http://[bad", "WARC/1.1\r\n\r\n"), (2, "http://a.org/2?q=1", "same")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, record_type string").repartition(3)
    found = archive_pages(pages).collect()
    assert len(found) == len(rows)
    last = {}
    for page_id, _, html in rows:
        last[html or ""] = max(page_id, last.get(html or "", 0))
    for r in found:
        payload = next(html or "" for page_id, _, html in rows if page_id == r.page_id).encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        response = last[payload.decode()]
        assert (r.record_type, r.refers_to) == (("response", None) if r.page_id == response else ("revisit", response))
    keys = [(r.url_key, r.captured_at) for r in found]
    assert keys == sorted(keys)
    assert archive_pages(pages.limit(0)).count() == 0


def test_index_order_holds_over_many_ranges(spark, monkeypatch):
    monkeypatch.setattr(web_archive, "ENTRIES_PER_RANGE", 20)
    # One address has half of all captures.
    pages = spark.range(400).selectExpr(
        "id * 7 % 400 AS page_id", "if(id % 2 = 0, 'http://a.org/', concat('http://b.org/', id % 9)) AS url", "string(id) AS html")
    index = archive_pages(pages.repartition(6))
    assert index.rdd.getNumPartitions() > 10
    parts = index.rdd.glom().map(lambda part: [(r.url_key, r.captured_at, r.page_id) for r in part]).collect()
    assert max(map(len, parts)) < 80
    found = [key for part in parts for key in part]
    assert found == sorted(found) and sorted(x[2] for x in found) == list(range(400))


def test_components_with_a_node_of_very_many_links(spark):
    links = [(0, i) for i in range(1, 300)] + [(i, i + 1) for i in range(400, 440)] + [(299, 350), (None, 1), (5, 5)]
    table = spark.createDataFrame(links, "x long, y long")
    want = {i: 0 for i in [*range(300), 350]} | {i: 400 for i in range(400, 441)}
    assert {r.node: r.component for r in connected_components(table).collect()} == want


def test_loser_tree_merges_runs():
    random.seed(1)
    for n in (0, 1, 2, 3, 7):
        runs = [sorted((f"k{random.randrange(5)}", random.randrange(9), 1, 0, "", "", None, str(i), j) for j in range(random.randrange(6)))
                for i in range(n)]
        merged = list(LoserTree([iter(x) for x in runs]))
        assert [x[:2] for x in merged] == sorted(x[:2] for run in runs for x in run)


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body>
<nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies</div>
<article><header><h1>Tom &amp; Ann</h1></header><p>First <b>bold</b>\n  line<br>goes on.<p>Second &lt;b&gt;
<div class="ad">Buy</div><script>var t="</p>";</script><ul><li>one<li>two</ul>
<section id="comments"><p>Nice!</p></section></article><aside>More</aside><footer>&copy; x</footer>"""


def test_main_texts(spark):
    menu = "<div>Home News</div>"
    rows = [(1, "http://a.org/1", PAGE), (2, None, None), (3, "http://a.org/3", ""),
            (4, "http://b.org/n/1", f"<body>{menu}<p>Own text</p><div>All rights</div>"),
            (5, "http://b.org/n/2", f"<body>{menu}<p>Other text</p><div>All rights</div>"),
            (6, "http://c.org/1", f"<body>{menu}<p>Alone</p>")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string").coalesce(1)
    found = {r.page_id: r.text for r in main_texts(pages).collect()}
    assert found == {1: "Tom & Ann\nFirst bold line goes on.\nSecond <b>\none\ntwo", 2: "", 3: "",
                     4: "Own text", 5: "Other text", 6: "Home News\nAlone"}
    assert main_texts(pages.limit(0)).count() == 0


def test_copies_and_far_neighbours_lose_shared_lines(spark):
    def page(text, more=""):
        return f"<body>{more}<div>Home News</div><p>{text}</p><div>All rights</div>"

    rows = [(i, f"http://a.org/n/{i}", page("Copied")) for i in range(5)]
    rows += [(10 + i, f"http://a.org/o/{i}", page(f"Own {i}")) for i in range(40)]
    rows += [(60, "http://a.org/p/1", page("Remark", "<!-- <main> -->")), (61, "http://a.org/p/2", page("Script", "<script>'<main>'</script>"))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(5)
    want = {i: "Copied" for i in range(5)} | {10 + i: f"Own {i}" for i in range(40)} | {60: "Remark", 61: "Script"}
    assert {r.page_id: r.text for r in main_texts(pages).collect()} == want
    # Every page at the edge of a partition has its neighbours in others.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert {r.page_id: r.text for r in main_texts(pages).collect()} == want
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_pages_with_an_article_are_compared_too(spark):
    def page(i):
        return (f"<body><div>Home News</div><h1>Title {i}</h1><article><p>Own {i}</p><p>Said by all</p></article>"
                "<div>All rights</div>")

    rows = [(i, f"http://a.org/n/{i}", page(i)) for i in range(3)] + [(9, "http://b.org/9", page(9))]
    found = {r.page_id: r.text for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    # Nothing tells the title of the only page of a host from its menu.
    assert found == {i: f"Title {i}\nOwn {i}\nSaid by all" for i in range(3)} | {9: "Own 9\nSaid by all"}


def test_long_pages_are_aligned_in_little_memory():
    a, b = ([*range(5), *range(start, start + 200_000), -1] for start in (1_000, 1_000_000))
    assert shared_lines(a, b) == {*range(5), len(a) - 1}


def test_shared_lines_are_a_longest_common_subsequence():
    random.seed(2)
    for _ in range(200):
        a, b = (random.choices("abcd", k=random.randrange(9)) for _ in range(2))
        longest = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                longest[i + 1, j + 1] = longest[i, j] + 1 if x == y else max(longest[i, j + 1], longest[i + 1, j])
        shared, rest = shared_lines(a, b), iter(b)
        assert len(shared) == longest[-1, -1] and all(a[i] in rest for i in sorted(shared))


def test_vector_links_equal_all_pairs(spark):
    random_ = np.random.default_rng(4)
    centres = random_.normal(size=(8, 16))
    vectors = [(centres[i % 8] + random_.normal(size=16) * 0.25).tolist() for i in range(150)]
    rows = [(i, x, i % 2) for i, x in enumerate(vectors)] + [(200 + i, vectors[0], 0) for i in range(5)]
    rows += [(300, None, 0), (301, [0.0] * 16, 0), (302, [math.nan, *vectors[0][1:]], 0), (303, [None, *vectors[0][1:]], 0),
             (304, vectors[0], None), (305, [], 0), (306, vectors[0][:4], 0), (307, [math.inf, *vectors[0][1:]], 0)]
    table = spark.createDataFrame([(*r, 9) for r in rows], "vec_id long, embedding array<double>, label int, n_links int").repartition(3)
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_duplicates(table).collect()}
    usable = [(i, np.array(x) / np.linalg.norm(x), label) for i, x, label in rows if i < 300]
    near = {i: [j for j, y, other in usable if j != i and other == label and x @ y >= 0.93] for i, x, label in usable}
    root = {i: i for i, _, _ in rows}
    for _ in rows:
        for i, others in near.items():
            root[i] = min([root[i], *(root[j] for j in others)])
    assert found == {i: (len(near.get(i, [])), root[i], root[i] == i) for i in root}
    assert sum(map(len, near.values())) > 300
    assert embedding_duplicates(table.limit(0)).count() == 0
