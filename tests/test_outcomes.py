"""Influence, track records, learned words, reactions to news, tests of signals, advice and the refreshed store."""

from __future__ import annotations

import datetime as dt
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, rows_of_spark
from tests.test_plans import plan_of
from tickerlens.operators import echo, influence, regression, suggestions
from tickerlens.operators.signals import SIGNAL_COLUMNS
from tickerlens.plans import batch
from tickerlens.plans.inputs import Inputs
from tickerlens.plans.refresh import SignalStore

MONDAY = dt.date(2018, 1, 1)
MONDAY_START = dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc)


def day(n: int) -> dt.date:
    return MONDAY + dt.timedelta(days=n)


def dense_shares(posts: list[tuple[str, list[str]]], follow: float) -> dict[str, float]:
    """Long-run visits by solving the linear system of the whole network."""
    names = sorted({a for a, _ in posts} | {m for _, ms in posts for m in ms})
    at = {n: i for i, n in enumerate(names)}
    weight = np.zeros((len(names), len(names)))
    for author, mentioned in posts:
        for m in set(mentioned) - {author}:
            weight[at[author], at[m]] += 1
    move = np.full(weight.shape, 1 / len(names))
    linked = weight.sum(1) > 0
    move[linked] = follow * weight[linked] / weight[linked].sum(1, keepdims=True) + (1 - follow) / len(names)
    system = np.vstack([move.T - np.eye(len(names)), np.ones(len(names))])
    return dict(zip(names, np.linalg.lstsq(system, np.r_[np.zeros(len(names)), 1], rcond=None)[0]))


@pytest.mark.parametrize("follow", [0.85, 0.5])
def test_influence_equals_dense_solution(spark, tmp_path, follow):
    # Posts made up for the test: a hub, a pair that only link to each other, self-mentions, a bare '@', case changes.
    texts = [("Ann", "@bob @carl hello"), ("ann", "@BOB again @bob"), ("bob", "@ carl split tag"), ("carl", "nobody @ "),
             ("dora", "@dora only me"), ("eve", "@Finn"), ("finn", "@eve"), ("gus", "@bob"), ("hal", "@bob @eve"), ("ida", None)]
    posts = spark.createDataFrame([(str(i), u, t) for i, (u, t) in enumerate(texts)], "post_id STRING, username STRING, text STRING")
    got = {r.account: r for r in influence.account_influence(posts, str(tmp_path), follow).collect()}
    want = dense_shares([("ann", ["bob", "carl"]), ("ann", ["bob"]), ("bob", ["carl"]), ("carl", []), ("dora", []), ("eve", ["finn"]),
                         ("finn", ["eve"]), ("gus", ["bob"]), ("hal", ["bob", "eve"]), ("ida", [])], follow)
    assert {a: r.influence for a, r in got.items()} == pytest.approx(want, rel=1e-7)
    assert sum(r.influence for r in got.values()) == pytest.approx(1)
    assert (got["ann"].posts, got["bob"].mentioned_by, got["dora"].mentioned_by) == (2, 3, 0)


def test_influence_without_posts(spark, tmp_path):
    posts = spark.createDataFrame([], "post_id STRING, username STRING, text STRING")
    assert influence.account_influence(posts, str(tmp_path)).count() == 0


def test_influence_sends_no_table_through_the_driver(spark, tmp_path):
    posts = spark.createDataFrame([("1", "ann", "@bob"), ("2", "bob", "@carl @ann")], "post_id STRING, username STRING, text STRING")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")
    try:
        assert influence.account_influence(posts, str(tmp_path)).count() == 3
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")


def test_influence_of_stored_posts(spark, sf0001):
    table = batch.account_influence(spark, sf0001)
    total, least, accounts = table.agg(F.sum("influence"), F.min("influence"), F.count("*")).first()
    assert total == pytest.approx(1) and least > 0 and accounts == table.select("account").distinct().count()


def test_posts_around_news_are_counted_to_the_minute(spark):
    noon = dt.datetime(2018, 1, 1, 12, tzinfo=dt.timezone.utc)
    posts = [("A", noon + dt.timedelta(minutes=m), u, s) for m, u, s in [
        (-1441, "far", 4.0), (-1440, "ann", 1.0), (-1, "ann", None), (0, "ann", 3.0), (0, "bob", 4.0), (5, "ann", None),
        (1439, "cy", 2.0), (1439, None, 1.0), (1440, "late", 0.0)]]
    news = [("1", "A", noon), ("2", "A", noon), ("3", "B", noon), ("4", "A", noon + dt.timedelta(minutes=6)), ("5", "A", noon + dt.timedelta(days=9))]
    got = echo.news_echo(spark.createDataFrame(news, "headline_id STRING, ticker STRING, published TIMESTAMP"),
                         spark.createDataFrame(posts, "ticker STRING, ts TIMESTAMP, username STRING, sentiment DOUBLE"))
    rows = {r.headline_id: tuple(r)[3:] for r in got.collect()}
    assert rows == {"1": (2, 5, 3, 0, 1.0, 2.5), "2": rows["1"], "3": (0, 0, 0, None, None, None),
                    "4": (4, 3, 2, 1433, 3.5, 1.0), "5": (0, 0, 0, None, None, None)}


def test_echo_works_on_spans_of_a_timeline(spark):
    # Posts and headlines made up for the test, over eleven days: nine spans for a reach of an hour.
    rnd = np.random.default_rng(4)
    minutes, news = rnd.integers(0, 16000, 900), sorted({*rnd.integers(0, 16000, 80), 1799, 1800, 1801, 3600})
    posts = [("A", MONDAY_START + dt.timedelta(minutes=int(m)), f"u{m % 7}", float(m % 5)) for m in minutes]
    heads = [(str(m), "A", MONDAY_START + dt.timedelta(minutes=int(m))) for m in news]
    got = echo.news_echo(spark.createDataFrame(heads, "headline_id STRING, ticker STRING, published TIMESTAMP"),
                         spark.createDataFrame(posts, "ticker STRING, ts TIMESTAMP, username STRING, sentiment DOUBLE"), hours=1)
    want = {}
    for m in news:
        before, after = ([p for p in minutes if low <= p < low + 60] for low in (m - 60, m))
        want[str(m)] = (len(before), len(after), len({p % 7 for p in after}), min(after) - m if after else None,
                        *(pytest.approx(np.mean([p % 5 for p in ps])) if ps else None for ps in (before, after)))
    assert {r.headline_id: tuple(r)[3:] for r in got.collect()} == want
    # Only whole spans are added up along a ticker; its minutes are ordered within a span.
    windows = re.findall(r"windowspecdefinition\((.*?) ASC", plan_of(got))
    assert {re.sub(r"#\d+L?", "", w) for w in windows} == {"ticker, span", "ticker, span, at"}


def test_suggestions_name_words_beyond_the_keywords(spark):
    # Posts made up for the test: 'acme' stands for ACME Corp, 'the' for nothing.
    texts = ["ACME Corp the acme"] * 8 + ["acme the http://x.example/rare"] * 3 + ["the rest"] * 40 + [None]
    posts = spark.createDataFrame([(t,) for t in texts], "text STRING")
    tags = posts.where("text LIKE 'ACME%'").withColumn("ticker", F.lit("A"))
    got = suggestions.keyword_suggestions(posts, tags).collect()
    cells = [(8, 11 * 8 / 52), (3, 11 * 44 / 52), (41, 41 * 44 / 52)]
    assert [tuple(r) for r in got] == [("A", "acme", 8, 3, pytest.approx(2 * sum(o * np.log(o / e) for o, e in cells)))]


def plain_effect(rows) -> list[tuple[float, float]]:
    """Coefficients and errors from all observations at once."""
    x = np.column_stack([np.ones(len(rows)), rows.post_sentiment.fillna(2), rows.headline_sentiment.fillna(2),
                         np.log(1 + rows.post_count), np.log(1 + rows.headline_count), rows.ret]).astype(float)
    y = (rows.gain - rows.groupby("date").gain.transform("mean")).to_numpy()
    fitted = np.linalg.lstsq(x, y, rcond=None)[0]
    by_day = np.array([s.sum(0) for _, s in rows.assign(i=range(len(rows))).groupby("date").i.apply(
        lambda i: (x * (y - x @ fitted)[:, None])[i]).items()])
    inverse = np.linalg.inv(x.T @ x)
    return list(zip(fitted, np.sqrt(np.diagonal(inverse @ by_day.T @ by_day @ inverse))))


def test_effect_equals_a_plain_fit(spark, sf0001):
    got = batch.sentiment_effect(spark, sf0001).collect()
    signals = batch.daily_signals(spark, sf0001).toPandas()
    rows = signals[signals.ret.notna()].merge(batch.T.next_day_gains(Inputs(spark, sf0001).aligned).toPandas(), on=["ticker", "date"])
    assert [r.term for r in got] == list(regression.TERMS) and {r.n for r in got} == {len(rows)}
    for r, (coefficient, error) in zip(got, plain_effect(rows), strict=True):
        assert (r.coefficient, r.std_error, r.t) == (pytest.approx(coefficient, abs=1e-12), pytest.approx(error), pytest.approx(coefficient / error, abs=1e-8))


def test_effect_without_a_unique_fit(spark):
    signals = spark.createDataFrame([("A", day(d), None, None, 0, 0, 0.1 * d) for d in range(3)],
                                    "ticker STRING, date DATE, post_sentiment DOUBLE, headline_sentiment DOUBLE, post_count LONG, headline_count LONG, ret DOUBLE")
    gains = spark.createDataFrame([("A", day(d), 0.1) for d in range(3)], "ticker STRING, date DATE, gain DOUBLE")
    for rows, n in ((gains, 3), (gains.limit(0), 0)):
        assert [tuple(r) for r in regression.sentiment_effect(signals, rows).collect()] == [(k, n, None, None, None) for k in regression.TERMS]


def test_store_takes_in_late_lines_once(spark, sf0001, tmp_path):
    raw = {name: Inputs(spark, sf0001).raw(name) for name in ("post_lines", "headline_lines")}
    part = lambda keep: Inputs(spark, sf0001, {name: lines.where(keep) for name, lines in raw.items()})
    third = F.col("line_id") % 3
    store = SignalStore(spark, str(tmp_path / "store"))
    store.start(part(third == 0))
    before = {(r.ticker, r.date): r.post_count for r in store.signals.collect()}
    changed = store.add(part(third > 0), str(tmp_path / "a")).collect()
    assert changed and all(before[r.ticker, r.date] + r.new_posts == r.post_count for r in changed)
    full = rows_of_spark(batch.daily_signals(spark, sf0001), SIGNAL_COLUMNS)
    assert_same(rows_of_spark(store.signals, SIGNAL_COLUMNS), full)
    assert store.add(part(third > 1), str(tmp_path / "b")).count() == 0
    assert store.add(part(third > 5), str(tmp_path / "c")).count() == 0
    assert_same(rows_of_spark(store.signals, SIGNAL_COLUMNS), full)


def test_store_mends_an_attempt_that_broke_off(spark, sf0001, tmp_path):
    raw = Inputs(spark, sf0001).raw("post_lines")
    store = SignalStore(spark, str(tmp_path / "store"))
    store.start(Inputs(spark, sf0001, {"post_lines": raw.where("line_id % 2 = 0")}))
    old = store.signals.toPandas()
    store.add(Inputs(spark, sf0001), str(tmp_path / "a"))
    # As if the job had ended after storing the tags, before the signals.
    spark.createDataFrame(old, store.signals.schema).write.mode("overwrite").partitionBy("month").parquet(f"{store.folder}/signals")
    store.add(Inputs(spark, sf0001), str(tmp_path / "b"))
    assert_same(rows_of_spark(store.signals, SIGNAL_COLUMNS), rows_of_spark(batch.daily_signals(spark, sf0001), SIGNAL_COLUMNS))
