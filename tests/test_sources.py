"""Readers on small hand-written lines, including the odd ones each reader must reject."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from tests.test_plans import plan_of
from tickerlens.sources import timeline
from tickerlens.sources.headlines import headline_rejects, news_host, scan_headlines
from tickerlens.sources.listings import scan_listings
from tickerlens.sources.posts import REPAIR_PATTERN, post_rejects, scan_posts
from tickerlens.sources.prices import price_rejects, scan_prices
from tickerlens.sources.watchlist import scan_watchlist

# Post lines made up for the test: a header, valid posts, a ';' inside a text,
# quotes inside a text, an empty text, a date without time, a bad count and a
# line without separators.
POST_LINES = [
    "username;date;retweets;favorites;text;geo;mentions;hashtags;id;permalink",
    'alpha;2018-01-02 09:30;10;20;"ACME is great. Bad day!";;;;"1";https://example.com/1',
    'beta;2018-01-02 10:00;0;1;"Acme Corp looks poor @alpha #sell";;@alpha;#sell;"2";https://example.com/2',
    'alpha;2018-01-03 11:00;1;2;"good day; ACME up";;;;"3";https://example.com/3',
    'gamma;2018-01-06 12:00;3;4;"They said "ACMEX" twice";Boston, MA;;;"4";https://example.com/4',
    'gamma;2018-01-08 08:00;0;0;"";;;;"5";https://example.com/5',
    'gamma;2018-01-08;0;0;"short date";;;;"6";https://example.com/6',
    'gamma;2018-01-08 08:05;x;0;"odd count";;;;"7";https://example.com/7',
    "no separators here",
    'gamma;2018-02-30 08:05;1;0;"impossible day";;;;"9";https://example.com/9',
]


def post_raw(spark, lines=POST_LINES):
    rows = [(i + 1, "twitter/x.csv", line, dt.datetime(2018, 5, 1, 0, 0, i)) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id BIGINT, path STRING, line STRING, landed_at TIMESTAMP")


def test_scan_posts_keeps_collector_quirks(spark):
    got = {r.line_id: r for r in scan_posts(post_raw(spark)).collect()}
    assert sorted(got) == [2, 3, 4, 5]
    assert got[2].text == "ACME is great. Bad day!" and got[2].retweets == 10
    assert got[2].ts == dt.datetime(2018, 1, 2, 9, 30) and got[2].date == dt.date(2018, 1, 2)
    assert got[3].mentions == ["@alpha"] and got[3].hashtags == ["#sell"]
    assert got[4].text == "good da" and got[4].post_id == "3" and got[4].geo == ""
    assert got[5].text == 'They said "ACMEX" twice' and got[5].geo == "Boston, MA"
    assert got[2].mentions == [] and got[2].permalink == "https://example.com/1"


def test_repair_restores_text_with_semicolon(spark):
    got = {r.line_id: r for r in scan_posts(post_raw(spark), repair=True).collect()}
    assert got[4].text == "good day; ACME up"
    assert got[5].text == 'They said "ACMEX" twice'


def test_repair_follows_its_pattern_without_running_it_per_field(spark):
    # Lines made up for the test: texts with ';' that the pattern takes whole or, for one flaw each, does not.
    texts = ['"a;b"', '"a;"b";c"', '"a;b', 'a;b"', '"a\n;b"', '"a\u2028;b"', '";"', '"a";";', '"a"', "a;b"]
    ends = ['"1";link', '"1"2";link', "1;link", '"";', '"1"\n;link', '"1";link\n']
    lines = [f"u;2016-01-01 10:00;1;2;{t};g;@m;#h;{e}" for t in texts for e in ends]
    repaired = scan_posts(post_raw(spark, lines), repair=True)
    plain = {r.line_id: r.text for r in scan_posts(post_raw(spark, lines)).collect()}
    pattern = re.compile(REPAIR_PATTERN.replace(".*", "[^\n\r\x85\u2028\u2029]*"))
    wanted = {i: m[5] if (m := pattern.search(line)) else plain.get(i) for i, line in enumerate(lines, 1)}
    got = {r.line_id: r.text for r in repaired.collect()}
    assert got == {i: t for i, t in wanted.items() if t}
    assert plan_of(repaired).count("regexp_extract(line") == 0


def test_post_rejects_give_first_failed_rule(spark):
    got = {r.line_id: r.reason for r in post_rejects(post_raw(spark)).collect()}
    assert got == {1: "date_length", 6: "text", 7: "date_length", 8: "counts", 9: "fields", 10: "date"}


def test_valid_and_rejected_add_up(spark, odd):
    raw = spark.read.parquet(f"{odd}/post_lines.parquet")
    assert scan_posts(raw).count() + post_rejects(raw).count() == raw.count()


# Headline lines made up for the test (tab-separated, quoted fields).
HEADLINE_LINES = [
    '"1"\t"20180102 09:00"\t"Acme Corp posts strong quarter"\t"https://example.com/a"',
    '"2"\t"20180103"\t""\t"https://example.com/b"',
    '"3"\t"2018"\t"Short date"\t"https://example.com/c"',
    '"4"\t"20180104"\t"Three fields"',
    '"5"\t"20180231"\t"Impossible date"\t"https://example.com/e"',
    '"6"\t"20180105"\t"Tab\tinside"\t"https://example.com/f"',
]


def headline_raw(spark):
    rows = [(i + 1, line, dt.datetime(2018, 5, 1)) for i, line in enumerate(HEADLINE_LINES)]
    return spark.createDataFrame(rows, "line_id BIGINT, line STRING, landed_at TIMESTAMP")


def test_scan_headlines(spark):
    got = {r.line_id: r for r in scan_headlines(headline_raw(spark)).collect()}
    assert sorted(got) == [1, 2]
    assert got[1].text == "Acme Corp posts strong quarter" and got[1].date == dt.date(2018, 1, 2)
    assert got[1].headline_id == "1"
    assert got[2].text == ""
    rejects = {r.line_id: r.reason for r in headline_rejects(headline_raw(spark)).collect()}
    assert rejects == {3: "date_length", 4: "fields", 5: "date", 6: "fields"}


# Listing lines made up for the test: header, padded symbol, class suffix, a
# symbol listed twice and an n/a sector.
LISTING_LINES = [
    ("stock_dataset/tickers/nyse.csv", '"Symbol","Name","Sector","Industry"'),
    ("stock_dataset/tickers/nyse.csv", '"ACME","Acme Corp","Industrials","Tools"'),
    ("stock_dataset/tickers/nyse.csv", '"BOLT  ","Bolt, Inc.","Technology","Hardware"'),
    ("stock_dataset/tickers/amex.csv", '"CORE^A","Core Trust","n/a","n/a"'),
    ("stock_dataset/tickers/amex.csv", '"DUPE","First Dupe","Finance","Banks"'),
    ("stock_dataset/tickers/nasdaq.csv", '"DUPE","Second Dupe","Finance","Banks"'),
]


def listing_raw(spark, lines=LISTING_LINES):
    rows = [(i + 1, p, line) for i, (p, line) in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id BIGINT, path STRING, line STRING")


def test_scan_listings(spark):
    got = {r.line_id: r for r in scan_listings(listing_raw(spark)).collect()}
    assert sorted(got) == [2, 3, 4, 5, 6]
    assert got[3].ticker == "BOLT" and got[3].company == "Bolt, Inc." and got[3].exchange == "nyse"
    assert got[4].sector is None and got[4].industry is None and got[4].ticker == "CORE^A"
    assert got[2].industry == "Tools"


# Price lines made up for the test.
PRICE_LINES = [
    ("stock_dataset/nyse/ACME.csv", "Date,Open,High,Low,Close,Adj Close,Volume"),
    ("stock_dataset/nyse/ACME.csv", "2018-01-02,1,1,1,1,100.0,1000"),
    ("stock_dataset/nyse/ACME.csv", "2018-01-03,null,null,null,null,null,null"),
    ("stock_dataset/nyse/ACME.csv", "2018-01-04,1,1,1,1,104.0,3000000000"),
    ("stock_dataset/nyse/ACME.csv", "2018-01-06,1,1,1,1,999.0,10"),
    ("stock_dataset/nyse/ACME.csv", "2018-01-08,1,1,1,1,108.0,1200"),
    ("stock_dataset/nyse/ACME.csv", "2018-01-09,1,1,1,1,81.0,900"),
    ("stock_dataset/amex/CORE%5EA.csv", "2018-01-09,1,1,1,1,NaN,900"),
    ("stock_dataset/amex/CORE%5EA.csv", "2018-13-09,1,1,1,1,5.0,900"),
]


def price_raw(spark, lines=PRICE_LINES):
    rows = [(i + 1, p, line) for i, (p, line) in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id BIGINT, path STRING, line STRING")


def test_scan_prices_and_rejects(spark):
    got = {r.line_id: r for r in scan_prices(price_raw(spark)).collect()}
    assert sorted(got) == [2, 4, 5, 6, 7]
    assert got[4].volume == 3_000_000_000 and got[4].ticker == "ACME" and got[4].exchange == "nyse"
    rejects = {r.line_id: (r.reason, r.ticker) for r in price_rejects(price_raw(spark)).collect()}
    assert rejects == {3: ("price", "ACME"), 8: ("price", "CORE^A"), 9: ("date", "CORE^A")}


def test_scan_watchlist_cleans_names(spark):
    # Watch-list lines made up for the test.
    lines = [("usernames/batch_01.txt", ' "Alpha" '), ("usernames/batch_01.txt", "   "),
             ("tickers/custom.csv", '" BOLT "'), ("tickers/custom.csv", "acme"),
             ("other/x.txt", "ignored")]
    raw = spark.createDataFrame([(i + 1, p, s) for i, (p, s) in enumerate(lines)],
                                "line_id BIGINT, path STRING, line STRING")
    got = [(r.kind, r.name) for r in scan_watchlist(raw).orderBy("line_id").collect()]
    assert got == [("account", "Alpha"), ("symbol", "BOLT"), ("symbol", "acme")]


def test_line_files_feed_the_readers(spark, tmp_path):
    from tickerlens.sources.files import read_line_files
    folder = tmp_path / "twitter"
    folder.mkdir()
    (folder / "alpha.csv").write_text("\n".join(POST_LINES[:4]) + "\n", encoding="utf-8")
    lines = read_line_files(spark, str(folder / "*.csv"), root=str(tmp_path))
    assert [r.path for r in lines.collect()] == ["twitter/alpha.csv"] * 4
    ids = [r.line_id for r in lines.orderBy("line_id").collect()]
    assert len(set(ids)) == 4
    got = scan_posts(lines).orderBy("line_id").collect()
    assert [r.text for r in got] == ["ACME is great. Bad day!", "Acme Corp looks poor @alpha #sell", "good da"]
def test_news_host_of_odd_urls(spark):
    # URLs made up for the test.
    cases = [("https://News.Example/a/1", "news.example"), ("http://wire.example:8080/x", "wire.example"),
             ("https://feed.example?id=3", "feed.example"), ("news.example/a", None), ("", None),
             (None, None), ("ftp://", None)]
    df = spark.createDataFrame(cases, "u STRING, want STRING")
    got = [(r.u, r.h) for r in df.select("u", news_host(F.col("u")).alias("h")).collect()]
    assert got == [(u, w) for u, w in cases]


def test_times_mean_utc_in_any_session(spark, sf0001):
    from tickerlens.plans import batch, jobs
    read = lambda: ([tuple(r) for r in batch.scan_posts(spark, sf0001).selectExpr("line_id", "unix_micros(ts)", "string(date)").orderBy("line_id").collect()],
                    [tuple(r) for r in batch.post_fields(spark, sf0001).selectExpr("page_id", "post_id", "unix_micros(ts)", "formatted_date").orderBy("page_id", "post_id").collect()],
                    [tuple(r) for r in jobs.post_export(spark, sf0001).selectExpr("post_id", "unix_micros(ts)", "text").orderBy("post_id", "ts", "text").collect()],
                    [tuple(r) for r in jobs.timeline_archive(spark, sf0001).selectExpr("post_id", "unix_micros(ts)", "string(date)").orderBy("post_id").collect()])
    want = read()
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert read() == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_pages_reach_the_parser_few_at_a_time(spark):
    # Pages made up for the test, the second half of them without posts.
    post = '<div class="js-stream-tweet" data-tweet-id="{}"><p class="js-tweet-text">hi</p></div>'
    html = [(i, post.format(i) * 2 if i < 100 else "<p>", "a") for i in range(200)]
    posts = timeline.extract_posts(spark.createDataFrame(html, "page_id BIGINT, items_html STRING, account STRING"), ("account",))
    assert sorted((r.page_id, r.post_id, r.text, r.account) for r in posts.collect()) == [(i, str(i), "hi", "a") for i in range(100) for _ in range(2)]
    # Arrow batches would hold thousands of pages.
    plan = plan_of(posts)
    assert plan.count("BatchEvalPython") == 1 and "Arrow" not in plan and "MapInPandas" not in plan
