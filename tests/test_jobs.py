"""End-to-end jobs: written outputs, round trips, merges and failures."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tickerlens.operators.signals import SIGNAL_COLUMNS
from tickerlens.plans import batch, jobs


def test_daily_signal_table_outputs(spark, sf0001, tmp_path):
    out = str(tmp_path / "signals")
    table = jobs.daily_signal_table(spark, sf0001, output=out)
    assert table.columns == SIGNAL_COLUMNS
    years = sorted(p for p in os.listdir(f"{out}/signals") if p.startswith("year="))
    assert years and years[0] == "year=2010"
    lazy = batch.daily_signals(spark, sf0001)
    assert table.exceptAll(lazy).count() == 0 and lazy.exceptAll(table).count() == 0
    counts = spark.read.parquet(f"{out}/series_count").first()
    assert counts.points == counts.observed + counts.missing
    staged = spark.read.parquet(f"{out}/staged/posts").groupBy("reason").count().collect()
    raw = spark.read.parquet(f"{sf0001}/post_lines.parquet").count()
    assert sum(r["count"] for r in staged) == raw
    quiet = table.where(F.col("post_count") == 0)
    assert quiet.where(F.col("post_sentiment").isNotNull()).count() == 0


def test_analyse_folder_of_another_year(spark, tmp_path):
    # Posts, headlines, listings and prices made up for the test.
    files = {
        "twitter/ann.csv": ["username;date;retweets;favorites;text;geo;mentions;hashtags;id;permalink",
                            'ann;2019-03-09 10:00;1;2;"$ACME good";;;;"11";https://posts.example/ann/status/11',
                            'ann;2018-01-02 10:00;1;2;"$ACME old";;;;"12";https://posts.example/ann/status/12', "", "broken"],
        "headlines.csv": ['"1"\t"20190312 0900"\t"Core Trust is good"\t"https://news.example/1"'],
        "stock_dataset/tickers/nyse.csv": ['"Symbol","Name","Sector","Industry"', '"ACME","Acme Corp","a","b"', '"CORE^A","Core Trust","a","b"'],
        "stock_dataset/nyse/ACME.csv": ["Date,Open,High,Low,Close,Adj Close,Volume", "2019-03-08,1,1,1,1,10,5", "2019-03-12,1,1,1,1,20,5", "x,1"],
        "stock_dataset/nyse/CORE%5EA.csv": ["2019-03-11,1,1,1,1,4,5"],
    }
    for name, lines in files.items():
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    lexicon = spark.createDataFrame([("good", 1)], "word STRING, polarity INT")
    run = lambda out, *dates: {(r.ticker, str(r.date)): r for r in jobs.analyse_folder(
        spark, str(tmp_path / "in"), lexicon, str(tmp_path / out), *dates).collect()}
    got = run("a", dt.date(2019, 3, 8))
    assert sorted(got) == [(t, f"2019-03-{d:02d}") for t in ("ACME", "CORE^A") for d in (8, 11, 12)]
    assert [got["ACME", f"2019-03-{d:02d}"].adj_close for d in (8, 11, 12)] == [10.0, 15.0, 20.0]
    assert got["ACME", "2019-03-11"].post_count == 1 and got["ACME", "2019-03-11"].is_filled
    assert got["CORE^A", "2019-03-12"].headline_count == 1
    assert {r.reason for r in spark.read.parquet(str(tmp_path / "a" / "staged" / "posts")).collect()} > {"ok"}
    assert min(d for _, d in run("b")) == "2018-01-02"
    assert max(d for _, d in run("c", dt.date(2019, 3, 8), dt.date(2019, 3, 9))) == "2019-03-11"


def test_ticker_report_fails_on_unknown(spark, sf0001, tmp_path):
    with pytest.raises(jobs.TickerNotResolved):
        jobs.ticker_report(spark, sf0001, "NOPE", output=str(tmp_path / "r"))


def test_ticker_report_rows(spark, sf0001, tmp_path):
    got = jobs.ticker_report(spark, sf0001, "QI", output=str(tmp_path / "r"))
    mentions = batch.mentioning_texts(spark, sf0001, "QI")
    assert got.count() == mentions.count() > 0
    assert got.where((F.col("source") == "headline") & F.col("retweets").isNotNull()).count() == 0
    assert os.path.isdir(str(tmp_path / "r" / "returns"))


def test_post_export_round_trip(spark, sf0001, tmp_path):
    out = str(tmp_path / "export")
    back = jobs.post_export(spark, sf0001, output=out)
    posts = batch.scan_posts(spark, sf0001).select(*jobs.EXPORT_COLUMNS)
    assert back.exceptAll(posts).count() == 0 and posts.exceptAll(back).count() == 0
    folders = [p for p in os.listdir(f"{out}/posts") if p.startswith("username=")]
    assert folders
    part = next(f for f in os.listdir(f"{out}/posts/{folders[0]}") if f.startswith("part-"))
    with open(f"{out}/posts/{folders[0]}/{part}", encoding="utf-8") as fh:
        assert fh.readline().rstrip("\n") == "username;date;retweets;favorites;text;geo;mentions;hashtags;id;permalink"


def test_upserts_equal_one_shot_dedupe(spark, sf0001, tmp_path):
    merged = jobs.upsert_post_archive(spark, sf0001, output=str(tmp_path / "a"))
    once = batch.dedupe_posts(spark, sf0001).select("post_id", "line_id", "retweets", "favorites", "text")
    assert merged.exceptAll(once).count() == 0 and once.exceptAll(merged).count() == 0
    store = jobs.upsert_price_history(spark, sf0001, output=str(tmp_path / "p"))
    assert store.groupBy("ticker", "date").count().where(F.col("count") > 1).count() == 0
    rows = batch.scan_prices(spark, sf0001)
    assert store.count() == rows.select("ticker", "date").distinct().count()


def test_price_archive_statuses(spark, sf0001, tmp_path):
    report = jobs.price_archive(spark, sf0001, output=str(tmp_path / "pa"))
    saved = report.where(F.col("status") == "saved")
    assert saved.where(F.col("first_date").isNull()).count() == 0
    assert report.where((F.col("status") == "failed") & (F.col("rows") != 0)).count() == 0


def test_timeline_archive_one_row_per_post(spark, sf0001, tmp_path):
    archive = jobs.timeline_archive(spark, sf0001, output=str(tmp_path / "t"))
    assert archive.count() == archive.select("post_id").distinct().count() > 0


def test_series_count_from_signals_equals_aligned_count(spark, sf0001, tmp_path):
    out = str(tmp_path / "s2")
    jobs.daily_signal_table(spark, sf0001, output=out)
    written = spark.read.parquet(f"{out}/series_count").first()
    direct = batch.series_count(spark, sf0001).first()
    assert tuple(written) == tuple(direct)


def test_price_store_keeps_one_row_per_ticker_date_across_exchanges(spark, tmp_path):
    from tests.test_sources import price_raw
    # The same symbol filed under two exchange folders, made up for the test.
    lines = [("stock_dataset/nyse/ACME.csv", "2018-01-02,1,1,1,1,100.0,1"),
             ("stock_dataset/amex/ACME.csv", "2018-01-02,1,1,1,1,101.0,2"),
             ("stock_dataset/nyse/ACME.csv", "2018-01-03,1,1,1,1,102.0,3")]
    from tickerlens.sources.prices import scan_prices
    prices = scan_prices(price_raw(spark, lines)).select(*jobs.STORE_FIELDS)
    store = str(tmp_path / "store")
    jobs.sinks.write_prices(prices.where("line_id = 1"), store)
    jobs.merge_prices(spark, store, prices, str(tmp_path / "s1"))
    jobs.merge_prices(spark, store, prices, str(tmp_path / "s2"))
    got = {(r.date.day, r.line_id) for r in jobs.read_price_store(spark, store).collect()}
    assert got == {(2, 2), (3, 3)}


def test_price_merge_rewrites_only_changed_histories(spark, tmp_path):
    schema = "exchange STRING, ticker STRING, date DATE, adj_close DOUBLE, volume BIGINT, line_id BIGINT"
    day = dt.date(2018, 1, 2)
    # Prices made up for the test: AAA gets an older and a known line, BBB a later one, CCC is new.
    old = [("nyse", "AAA", day, 5.0, 1, 5), ("nyse", "BBB", day, 6.0, 1, 6)]
    new = [("nyse", "AAA", day, 4.0, 1, 4), old[0], ("nyse", "BBB", day, 7.0, 1, 7), ("amex", "CCC", day, 8.0, 1, 8)]
    store = str(tmp_path / "store")

    def files():
        return {p.parent.name: p.name for p in (tmp_path / "store").rglob("part-*.parquet")}

    jobs.sinks.write_prices(spark.createDataFrame(old, schema), store)
    first = files()
    jobs.merge_prices(spark, store, spark.createDataFrame(new, schema), str(tmp_path / "s1"))
    second = files()
    assert second["ticker=AAA"] == first["ticker=AAA"] and second["ticker=BBB"] != first["ticker=BBB"]
    jobs.merge_prices(spark, store, spark.createDataFrame(new, schema), str(tmp_path / "s2"))
    assert files() == second
    assert sorted(r.adj_close for r in jobs.read_price_store(spark, store).collect()) == [5.0, 7.0, 8.0]
