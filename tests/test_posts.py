"""Post archive operators against brute-force versions and documented rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from tickerlens.operators import posts as P
from tickerlens.operators.ranking import rank_within
from tickerlens.plans import batch


def test_distributed_rank_equals_window_rank(spark, sf001):
    deduped = batch._deduped_full(batch.Inputs(spark, sf001))
    got = batch.latest_posts(spark, sf001)
    w = Window.partitionBy("username").orderBy(F.col("ts").desc(), F.col("post_id").cast("decimal(38,0)").desc())
    brute = deduped.select("username", F.row_number().over(w).cast("int").alias("rank"), "post_id", "ts")
    assert got.exceptAll(brute).count() == 0 and brute.exceptAll(got).count() == 0


def test_rank_splits_a_hot_group(spark):
    # One hot group holding most rows, and a few small ones, made up for the test.
    rows = [("hot", i) for i in range(500)] + [(f"g{i % 7}", i) for i in range(40)]
    df = spark.createDataFrame(rows, "g STRING, v INT")
    ranked = rank_within(df, ["g"], [F.col("v").desc()], partitions=16)
    got = {(r.g, r.v): r.rank for r in ranked.collect()}
    assert got[("hot", 499)] == 1 and got[("hot", 0)] == 500
    for g in {r[0] for r in rows}:
        ranks = sorted(rank for (gg, _), rank in got.items() if gg == g)
        assert ranks == list(range(1, len(ranks) + 1))


def test_latest_posts_with_limit(spark, sf001):
    got = batch.latest_posts(spark, sf001, max_posts=3)
    assert got.groupBy("username").count().where(F.col("count") > 3).count() == 0
    full = batch.latest_posts(spark, sf001).where(F.col("rank") <= 3)
    assert got.exceptAll(full).count() == 0 and full.exceptAll(got).count() == 0


def test_dedupe_keeps_latest_landed_copy(spark):
    # Copies of two posts made up for the test.
    rows = [("p1", 1, dt.datetime(2018, 5, 1), 1), ("p1", 2, dt.datetime(2018, 5, 3), 5),
            ("p1", 3, dt.datetime(2018, 5, 3), 7), ("p2", 4, dt.datetime(2018, 5, 1), 0)]
    df = spark.createDataFrame(rows, "post_id STRING, line_id BIGINT, landed_at TIMESTAMP, retweets INT")
    got = {r.post_id: (r.line_id, r.retweets, r.copies) for r in P.dedupe_posts(df).collect()}
    assert got == {"p1": (3, 7, 3), "p2": (4, 0, 1)}


def test_search_terms_and_dates(spark, sf001):
    posts = batch.Inputs(spark, sf001).posts
    hits = batch.search_posts(spark, sf001, since=dt.date(2015, 1, 1), until=dt.date(2016, 1, 1),
                              query="QI looks")
    brute = posts.where((F.col("date") >= "2015-01-01") & (F.col("date") < "2016-01-01")
                        & F.lower("text").contains("qi") & F.lower("text").contains("looks"))
    assert hits.count() == brute.count() > 0


def test_posts_near_uses_great_circle_distance(spark):
    # Places and posts made up for the test.
    places = spark.createDataFrame([("A", 0.0, 0.0), ("B", 0.0, 0.2), ("C", 10.0, 10.0)],
                                   "geo STRING, lat DOUBLE, lon DOUBLE")
    posts = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C"), (4, "b"), (5, "")], "line_id BIGINT, geo STRING")
    got = {r.line_id: r.distance_mi for r in P.posts_near(posts, places, "A", within=15.0).collect()}
    assert set(got) == {1, 2} and abs(got[2] - 13.82) < 0.05


def test_sample_is_repeatable_and_near_fraction(spark, sf001):
    a = batch.sample_posts(spark, sf001, fraction=0.1)
    b = batch.sample_posts(spark, sf001, fraction=0.1)
    n = batch.scan_posts(spark, sf001).count()
    k = a.count()
    assert a.exceptAll(b).count() == 0
    assert abs(k - 0.1 * n) <= 3 * (n * 0.1 * 0.9) ** 0.5
