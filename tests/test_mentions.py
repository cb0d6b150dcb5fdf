"""Keyword building, substring and token tagging, ticker resolution."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.test_sources import listing_raw
from tickerlens.operators import mentions as M
from tickerlens.plans import batch
from tickerlens.sources.listings import scan_listings

D = dt.date(2018, 1, 2)


def texts(spark, items):
    """Posts made up for the test, one per item, all on one date."""
    rows = [("post", i + 1, D, t) for i, t in enumerate(items)]
    return spark.createDataFrame(rows, "source STRING, line_id BIGINT, date DATE, text STRING")


def test_keywords_sorted_and_without_blanks(spark):
    kw = {r.ticker: (r.listings, r.keywords) for r in M.build_keywords(scan_listings(listing_raw(spark))).collect()}
    assert kw["ACME"] == (1, ["ACME", "Acme Corp"])
    assert kw["DUPE"] == (2, ["DUPE", "First Dupe", "Second Dupe"])
    kinds = M.build_keywords(scan_listings(listing_raw(spark)), ("ticker", "sector", "industry"))
    assert {r.ticker: r.keywords for r in kinds.collect()}["CORE^A"] == ["CORE^A"]


def test_substring_and_token_tags(spark):
    listings = scan_listings(listing_raw(spark))
    items = ["ACME is great.", "Acme Corp looks poor", "They said ACMEX twice", "$ACME and #BOLT",
             "Bolt, Inc. rallies", "DUPE up", "nothing here", "CORE^A holders"]
    sub = {(r.line_id, r.ticker) for r in M.tag_mentions(texts(spark, items), listings).collect()}
    assert sub == {(1, "ACME"), (2, "ACME"), (3, "ACME"), (4, "ACME"), (4, "BOLT"),
                   (5, "BOLT"), (8, "CORE^A")}
    tok = {(r.line_id, r.ticker) for r in M.tag_mentions(texts(spark, items), listings, "token").collect()}
    assert tok == {(1, "ACME"), (2, "ACME"), (4, "ACME"), (4, "BOLT"), (5, "BOLT"), (8, "CORE^A")}


def test_short_odd_and_repeated_keywords(spark):
    kw = spark.createDataFrame([("QI", ["QI", "Quillon Industries"]), ("Z", ["Z", "Zed"]), ("ACME", ["ACME", "Acme Corp"]),
                                ("[A]", ["[A]", "\U0001F680x"]), ("MULT", ["up", "a\nb", "QI"]), ("...", ["..."])],
                               "ticker STRING, keywords ARRAY<STRING>")
    items = ["QUIQIX up", "Zed and ACMEX", "nothing", "Q", "Acme Corp ACME Acme Corp", "", None, "see [A]",
             "to the \U0001F680x", "a\nb", "wait..."]
    t = texts(spark, items)
    want = sorted((i + 1, r.ticker) for i, x in enumerate(items) for r in kw.collect() if any(k in (x or "") for k in r.keywords))
    assert sorted(tuple(r) for r in M.tag_substring(t, kw).select("line_id", "ticker").collect()) == want
    hits = sorted((i + 1, r.ticker, k) for i, x in enumerate(items) for r in kw.collect() for k in r.keywords if k in (x or ""))
    assert sorted(tuple(r) for r in M.keyword_hits(t, kw).select("line_id", "ticker", "keyword").collect()) == hits
    words = sorted(tuple(r) for r in M.tag_token(t, kw).select("line_id", "ticker").collect())
    assert words == [(1, "MULT"), (2, "Z"), (5, "ACME"), (8, "[A]"), (9, "[A]"), (10, "MULT")]


def test_no_keywords_tag_nothing(spark):
    kw = spark.createDataFrame([], "ticker STRING, keywords ARRAY<STRING>")
    assert M.tag_substring(texts(spark, ["ACME"]), kw).count() == 0
    assert M.tag_token(texts(spark, ["ACME"]), kw).count() == 0


def test_many_thousand_keywords_with_and_without_broadcast(spark):
    n = 30_000
    kw = spark.range(n).select(F.concat(F.lit("T"), F.hex("id")).alias("ticker"),
                               F.array(F.concat(F.lit("T"), F.hex("id"), F.lit("|")),
                                       F.concat(F.lit("Firm "), F.col("id").cast("string"), F.lit(" Ltd"))).alias("keywords"))
    items = [f"T{i:X}| beats Firm {n - i} Ltd" for i in range(1, n, 997)] + ["no firm", "Firm 7"]
    want = sorted((j + 1, f"T{k:X}") for j, i in enumerate(range(1, n, 997)) for k in {i, n - i})
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        for size in (limit, "-1"):
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
            tags = M.tag_substring(texts(spark, items), kw)
            assert "NestedLoop" not in tags._jdf.queryExecution().executedPlan().toString()
            assert sorted(tuple(r) for r in tags.select("line_id", "ticker").collect()) == want
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_keywords_are_filed_under_rare_pieces(spark):
    names = [f"{first} {chr(65 + i % 26)}{chr(97 + i // 26)}lmora Corp" for i, first in enumerate(["The", "First"] * 250)]
    keywords = spark.createDataFrame([(f"T{i}", [n]) for i, n in enumerate(names)], "ticker string, keywords array<string>")
    for whole_words in (False, True):
        filed = M.filed_keywords(keywords, whole_words).groupBy("_piece").count()
        assert filed.agg(F.sum("count"), F.max("count")).first()[:] == (500, 1)
    texts = spark.createDataFrame([(1, "The First of all"), (2, f"see {names[7]} and {names[8]}")], "line_id long, text string")
    for match in ("substring", "token"):
        assert {(r.line_id, r.ticker) for r in M.keyword_hits(texts, keywords, match).collect()} == {(2, "T7"), (2, "T8")}


def test_resolve_statuses(spark):
    listings = scan_listings(listing_raw(spark))
    req = spark.createDataFrame([("ACME",), ("BOLT",), ("CORE^A",), ("DUPE",), ("acme",)], "ticker STRING")
    got = {r.ticker: (r.status, r.company) for r in M.resolve_tickers(listings, req).collect()}
    assert got == {"ACME": ("ok", "Acme Corp"), "BOLT": ("ok", "Bolt, Inc."), "CORE^A": ("ok", "Core Trust"),
                   "DUPE": ("ambiguous", None), "acme": ("unknown", None)}


def test_all_ticker_tags_agree_with_single_ticker_filter(spark, sf001):
    tags = batch.tag_mentions(spark, sf001).where(F.col("ticker") == "QI").select("source", "line_id")
    single = batch.mentioning_texts(spark, sf001, "QI").select("source", "line_id")
    assert tags.exceptAll(single).count() == 0 and single.exceptAll(tags).count() == 0


def test_companies_with_the_same_first_letters_are_filed_apart(spark):
    # Company names made up for the test.
    names = [(f"T{a}{b}", [f"Staver{a}{b} Capital"]) for a in "abcdefghij" for b in "abcdefghij"]
    keywords = spark.createDataFrame(names, "ticker STRING, keywords ARRAY<STRING>")
    assert M.filed_keywords(keywords, False).groupBy("_piece").count().agg(F.max("count")).first()[0] == 1
    texts = spark.createDataFrame([("Staverab Capital and Staverab Capital fell, Staverac did not",)], "text STRING")
    assert [r.ticker for r in M.tag_substring(texts, keywords).collect()] == ["Tab"]
