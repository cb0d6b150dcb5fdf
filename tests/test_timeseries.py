"""Calendar alignment, linear filling, returns and labels on the documented price case."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.test_sources import price_raw
from tickerlens.operators import timeseries as T
from tickerlens.plans.batch import fill_linear, return_rates
from tickerlens.sources.prices import scan_prices

START, END = dt.date(2018, 1, 1), dt.date(2018, 1, 10)


def series(spark):
    prices = scan_prices(price_raw(spark)).where(F.col("ticker") == "ACME")
    aligned = T.align_to_calendar(prices, START, END)
    filled = T.fill_linear(aligned)
    out = T.with_direction_label(T.with_returns(filled))
    return {r.date.day: r for r in out.collect()}, {r.date.day: r for r in aligned.collect()}


def test_documented_fill_return_and_label(spark):
    rows, aligned = series(spark)
    assert sorted(rows) == [1, 2, 3, 4, 5, 8, 9, 10]
    assert [aligned[d].adj_close for d in (1, 2, 3, 4)] == [None, 100.0, None, 104.0]
    expected_fill = {1: None, 2: 100, 3: 102, 4: 104, 5: 106, 8: 108, 9: 81, 10: None}
    for d, v in expected_fill.items():
        assert rows[d].adj_close == (None if v is None else pytest.approx(v))
    assert rows[3].is_filled and rows[5].is_filled and not rows[4].is_filled and not rows[10].is_filled
    expected_ret = {2: None, 3: 0.02, 4: 0.019608, 5: 0.019231, 8: 0.018868, 9: -0.25, 10: None}
    for d, v in expected_ret.items():
        assert rows[d].ret == (None if v is None else pytest.approx(v, abs=1e-6))
    labels = {d: rows[d].label for d in rows}
    assert labels == {1: None, 2: None, 3: None, 4: None, 5: None, 8: 0, 9: None, 10: None}
    assert rows[1].day_index == 0 and rows[8].day_index == 5


def test_business_days_span(spark):
    cal = T.business_days(spark).agg(F.count("*"), F.max("date"), F.max("day_index")).first()
    assert tuple(cal) == (2150, dt.date(2018, 3, 30), 2149)


def test_fill_keeps_observed_and_returns_compound(spark, sf001):
    filled = fill_linear(spark, sf001)
    aligned = filled.where(~F.col("is_filled") & F.col("adj_close").isNotNull())
    raw = T.align_to_calendar(scan_prices(spark.read.parquet(f"{sf001}/price_lines.parquet")))
    joined = aligned.join(raw, ["ticker", "date"]).where(F.abs(aligned.adj_close - raw.adj_close) > 1e-9)
    assert joined.count() == 0
    rets = return_rates(spark, sf001).where(F.col("ret").isNotNull())
    stretch = (rets.join(filled, ["ticker", "date"]).groupBy("ticker")
               .agg(F.sum(F.log1p("ret")).alias("lg"), F.min("day_index").alias("a"),
                    F.max("day_index").alias("b"), F.count("*").alias("n")))
    one = stretch.where(F.col("b") - F.col("a") + 1 == F.col("n")).first()
    if one is not None:
        ends = {r.day_index: r.adj_close for r in filled.where(
            (F.col("ticker") == one.ticker) & F.col("day_index").isin(one.a - 1, one.b)).collect()}
        assert pytest.approx(ends[one.b] / ends[one.a - 1], rel=1e-9) == float(__import__("math").exp(one.lg))


def test_price_gaps_against_brute_force(spark):
    prices = scan_prices(price_raw(spark))
    aligned = T.align_to_calendar(prices, START, END)
    got = sorted((r.ticker, r.gap_start.day, r.gap_end.day, r.days, r.kind)
                 for r in T.price_gaps(aligned).collect())
    rows = sorted((r.ticker, r.day_index, r.date.day, r.adj_close) for r in aligned.collect())
    want = []
    for t in sorted({r[0] for r in rows}):
        series = [r for r in rows if r[0] == t]
        obs = [r[1] for r in series if r[3] is not None]
        run = []
        for r in series + [(t, None, None, 0.0)]:
            if r[3] is None:
                run.append(r)
                continue
            if run:
                i0, i1 = run[0][1], run[-1][1]
                kind = ("unobserved" if not obs else "leading" if i1 < min(obs)
                        else "trailing" if i0 > max(obs) else "interior")
                want.append((t, run[0][2], run[-1][2], len(run), kind))
                run = []
    assert got == sorted(want)
    assert ("ACME", 1, 1, 1, "leading") in got and ("ACME", 3, 3, 1, "interior") in got
    assert ("CORE^A", 1, 10, 8, "unobserved") not in got
