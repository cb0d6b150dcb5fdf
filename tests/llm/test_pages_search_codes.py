"""Page texts, ranked search and vector codes on small rows built here; all texts and vectors are made up for the tests."""

import collections
import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickerlens.llm import html_text, ranked_search, vector_codes

LONG = "A sentence of running text that tells something at length, with commas and more. " * 4


@pytest.mark.parametrize("html, want", [
    (None, ""), ("", ""), ("   ", ""), ("<html><head><title>t</title></head><body></body></html>", ""),
    # Menus, adverts, footers, scripts and comments around an article; an unclosed <b>; references with and without ';'.
    ("<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav><div class='top-ad'>Buy now</div>"
     "<article><h1>Title &amp\n more</h1><p><b>One&nbsp; two<br>three<p>Four <i>fi</i>ve &lt;b&gt;</p><script>var x='</p>'</script>"
     "<ul class=share><li>Share</ul></article><!-- no --><footer>&copy; 2020</footer></body></html>",
     "Title & more\nOne two three\nFour five <b>"),
    # No article element: sections of running text stay together, a short unnamed block beside them does not.
    (f"<body><div>Site</div><div><h2>Head</h2><div><p>{LONG}</p><p>Short.</p></div><div><p>{LONG}</p></div></div><div>Fine print</div></body>",
     f"Head\n{LONG.strip()}\nShort.\n{LONG.strip()}"),
    # Readers' comments, longer than the article, are articles of their own in many pages.
    (f"<main><article><header><h1>News</h1></header><p>Short text.</p><footer>By me</footer></article><div id=comments><article class=comment><p>{LONG * 3}</p></article></div></main>",
     "News\nShort text."),
    # A form around the whole page, a cookie notice, a hidden part, a menu without a name.
    ("<form><div class=cookie-notice><p>We use cookies</p></div><main><h1>T</h1><div><a>a</a><a>b</a><a>c</a><a>d</a></div><p hidden>x</p><table><tr><td>1<td>2</table></main></form>",
     "T\n1\n2"),
    ("plain text only", "plain text only"), ("<p>cut <b>off</b> <a href='x", "cut off"), ("<p>kept<!-- never closed", "kept"),
    ("<![if IE]><p>a < b</p><![endif]>", "a < b"), ("<div>" * 20_000 + "deep", "deep")])
def test_article_of_a_page(html, want):
    assert html_text.main_text(html) == want


def test_page_texts_keep_every_row(spark):
    pages = spark.createDataFrame([(1, None, None, "x"), (2, "u", "<p>é a</p>", "x"), (2, "u", "<p>é a</p>", "x")],
                                  "page_id long, url string, html string, text string")
    assert sorted(map(tuple, html_text.page_texts(pages).collect()), key=str) == [(1, None, "", 0), (2, "u", "é a", 3), (2, "u", "é a", 3)]
    assert html_text.page_texts(pages.limit(0)).count() == 0


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def best_by_scoring_all(docs, items, k):
    counts = [(i, collections.Counter(terms_of(t))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    n, total = len(counts), sum(sum(c.values()) for _, c in counts)
    df = collections.Counter(w for _, c in counts for w in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 10 + 90 * sum(c.values()) * n // total
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m))
                                for w in set(terms_of(text)) if c[w]), i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1)]
    return sorted(out)


def test_search_equals_scoring_every_document(spark):
    rng = random.Random(5)
    words = [f"{a}{b}" for a in ("ba", "Ko", "é", "x9", "zu") for b in range(60)]
    draw = lambda size: " ".join(rng.choice(words[:rng.choice([10, 300])]) + rng.choice(["", ",", "'s"]) for _ in range(size))
    docs = [(i, draw(rng.choice([1, 5, 40, 40, 400]))) for i in range(500)]
    docs += [(500 + i, t) for i, t in enumerate([None, "", "?!", docs[3][1], docs[3][1], "ba1 " * 30_000, "ba1", "BA1"])]
    items = [(i, draw(rng.choice([1, 8, 60]))) for i in range(40)] + [(40, None), (41, "..."), (42, "unheard"), (43, "ba1 ba1 BA1")]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("terms", F.lit("clash")).repartition(5)
    asked = spark.createDataFrame(items, "item_id long, text string").withColumn("score", F.lit("clash"))
    assert sorted(map(tuple, ranked_search.ranked_documents(table, asked).collect())) == best_by_scoring_all(docs, items, 10)
    assert ranked_search.ranked_documents(table.limit(0), asked).count() == 0
    assert ranked_search.ranked_documents(table, asked.limit(0)).count() == 0


def test_search_in_several_portions(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERY_CHARS", 12)
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", 2)
    docs, items = [(i, f"a{i % 7} b{i % 5}") for i in range(60)], [(i, f"a{i} b{i}") for i in range(7)]
    got = ranked_search.ranked_documents(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), 4)
    assert sorted(map(tuple, got.collect())) == best_by_scoring_all(docs, items, 4)


def test_bounds_exclude_documents():
    """A block in which one document holds all terms: the others are never scored exactly."""
    block = ranked_search.Block.__new__(ranked_search.Block)
    hashes = np.arange(1, 9, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    block.ids, block.length = np.arange(200), np.full(200, 100)
    block.once = block.most = ranked_search.occurrence_value(np.int64(1), block.length)
    doc, held = np.r_[np.zeros(8, int), np.arange(1, 200)], np.r_[hashes, np.repeat(hashes[:1], 199)]
    block.positions = 64
    block.present = ranked_search._slices(doc, held, 200, 64)
    block.repeated = np.zeros_like(block.present)
    scored = []
    block.term_counts = lambda docs, _: scored.extend(docs) or np.ones((len(docs), 8), np.int64) * (np.arange(8) < np.where(docs == 0, 8, 1)[:, None])
    best = [ranked_search.Best(1)]
    queries = ranked_search.Queries([0], hashes, [np.arange(8)], np.full(8, 1000))
    ranked_search._search_block(block, queries, best)
    assert best[0].ids.tolist() == [0] and len(scored) < 10


def coded_plainly(rows, rounds=6):
    kept = sorted((i, label, [math.floor(4096 * x) for x in v]) for i, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    parts = np.array([v for _, _, v in kept], object).reshape(len(kept), 8, -1)
    books = parts[:16].swapaxes(0, 1).copy()
    for turn in range(rounds + 1):
        away = ((parts[:, :, None] - books[None]) ** 2).sum(3)
        found = np.array([[min(range(books.shape[1]), key=lambda e: (row[k][e], e)) for k in range(8)] for row in away])
        if turn < rounds:
            for k in range(8):
                for e in set(found[:, k]):
                    members = parts[found[:, k] == e, k]
                    books[k, e] = members.sum(0) // len(members)
    error = [sum(away[i, k, found[i, k]] for k in range(8)) for i in range(len(kept))]
    total = collections.Counter()
    for (_, label, _), e in zip(kept, error):
        total[label] += e
    digest = hashlib.sha256(",".join(str(x) for x in books.ravel()).encode()).hexdigest()
    return [(i, "".join(f"{c:02x}" for c in found[n]), error[n], total[label], digest) for n, (i, label, _) in enumerate(kept)]


@pytest.mark.parametrize("count, spread", [(5, 1), (16, 1), (400, 1), (400, 0.001), (300, 20_000)])
def test_codes_equal_plain_clustering(spark, count, spread):
    rng = np.random.default_rng(count)
    vectors = (rng.normal(size=(count, 16)) * spread).astype(np.float32).astype(float)
    vectors[1::7] = vectors[0]  # many equal vectors, and so ties between equal entries
    rows = [(i, v.tolist(), [None, 1, 2][i % 3]) for i, v in enumerate(vectors)]
    rows += [(1000, None, 1), (1001, [None] * 16, 1), (1002, [math.nan] + [0.0] * 15, 1), (1003, [math.inf] + [0.0] * 15, None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("code", F.lit("clash")).repartition(3)
    assert sorted(map(tuple, vector_codes.vector_codes(table).collect())) == coded_plainly(rows)


def test_codes_without_vectors_and_of_mixed_lengths(spark):
    schema = "vec_id long, embedding array<float>, label int"
    assert vector_codes.vector_codes(spark.createDataFrame([(1, None, 1)], schema)).count() == 0
    with pytest.raises(ValueError, match="one length"):
        vector_codes.vector_codes(spark.createDataFrame([(1, [0.0] * 8, 1), (2, [0.0] * 16, 1)], schema))


def test_pivots_save_exact_distances():
    rng = np.random.default_rng(1)
    entries = rng.integers(-4000, 4000, (16, 8))
    parts = entries[rng.integers(0, 16, 3000)] + rng.integers(-200, 200, (3000, 8))
    pivots = vector_codes.far_apart(entries, 3)
    to_pivots, from_entries = vector_codes.distances(parts, pivots), vector_codes.distances(entries, pivots)
    found, away = vector_codes.nearest(parts, to_pivots, entries, pivots)
    exact = ((parts[:, None] - entries[None]) ** 2).sum(2)
    assert (found == exact.argmin(1)).all() and (away == exact.min(1)).all()
    bounds = np.abs(to_pivots[:, None] - from_entries[None]).max(2)
    assert (bounds > np.sqrt(away)[:, None]).mean() > 0.8
