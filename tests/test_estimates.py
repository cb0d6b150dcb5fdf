"""Approximate results stay within their stated error of the exact ones."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

from tickerlens.plans import batch


def test_daily_authors_are_close_to_the_exact_counts(spark, sf001):
    got = {(r.ticker, r.date): r.authors_approx for r in batch.approx_daily_authors(spark, sf001).collect()}
    exact = {(r.ticker, r.date): r.authors for r in batch.daily_attention(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(got[key] - n) <= (1 if n < 20 else 0.05 * n), (key, got[key], n)


def test_sentiment_quantiles_are_values_of_nearly_the_right_rank(spark, sf001):
    values = defaultdict(list)
    tags = batch.Inputs(spark, sf001).post_tags.where("sentiment is not null")
    for r in tags.select("ticker", "sentiment").collect():
        values[r.ticker].append(r.sentiment)
    got = {r.ticker: r for r in batch.approx_sentiment_quantiles(spark, sf001).collect()}
    assert got.keys() == values.keys()
    for ticker, found in values.items():
        found.sort()
        n = len(found)
        assert got[ticker].n == n
        for share, value in [(0.5, got[ticker].p50), (0.9, got[ticker].p90)]:
            low, high = bisect_left(found, value) + 1, bisect_right(found, value)
            # The value's ranks are low to high; the exact rank may fall between two values.
            assert low <= high and low - 1 <= share * n + 0.01 * n and high + 1 >= share * n - 0.01 * n, (ticker, share)
