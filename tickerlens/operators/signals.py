"""Daily text signals per stock and their relation to prices.

All aggregations group on (ticker, date)-like keys, so a hot ticker's rows are
spread over its days and map-side partial aggregation shrinks them before the
shuffle. Windows run over per-ticker daily series, whose length is bounded by
the calendar rather than by the text volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.functions.sentiment import HEADLINE_SENTIMENT_SQL, POST_SENTIMENT_SQL
from tickerlens.operators.mentions import TAG_MENTIONS_SQL
from tickerlens.operators.timeseries import (CALENDAR_END, CALENDAR_START, FILLED_PRICES_SQL,
                                             RETURN_RATES_SQL, next_business_day)
from tickerlens.sources.headlines import HOST_PATTERN
from tickerlens.sources.listings import LISTINGS_SQL
from tickerlens.sources.posts import VALID_POSTS_SQL


def daily_sentiment(tagged: DataFrame) -> DataFrame:
    """``tagged``: source, line_id, ticker, date, sentiment. Sum, mean and counts per ticker, source, date."""
    return (tagged.groupBy("ticker", "source", "date")
            .agg(F.count("*").alias("n"), F.count("sentiment").alias("scored"),
                 F.sum("sentiment").alias("total"))
            .withColumn("mean", F.try_divide(F.col("total"), F.col("scored").cast("double")))
            .select("ticker", "source", "date", "n", "scored", "total", "mean"))


def daily_attention(post_tags: DataFrame) -> DataFrame:
    """``post_tags``: ticker, date, username, retweets, favorites per tagged post line."""
    return (post_tags.groupBy("ticker", "date")
            .agg(F.count("*").alias("mentions"),
                 F.count_distinct("username").alias("authors"),
                 F.sum("retweets").cast("bigint").alias("retweets"),
                 F.sum("favorites").cast("bigint").alias("favorites")))


def headline_attention(headline_tags: DataFrame) -> DataFrame:
    """``headline_tags``: ticker, date, url, host, sentiment per tagged headline line.

    Per ticker and day: tagged headline lines, distinct articles (urls), distinct
    news hosts and the mean headline sentiment. The distinct counts are planned
    as a partial aggregation on (ticker, date, url) and (ticker, date, host)
    before the shuffle, so a hot ticker-day never sends every line to one task.
    """
    return (headline_tags.groupBy("ticker", "date")
            .agg(F.count("*").alias("headlines"),
                 F.count_distinct("url").alias("articles"),
                 F.count_distinct("host").alias("sources"),
                 F.avg("sentiment").alias("mean_sentiment")))


def coverage_gate(daily: DataFrame, min_daily: float = 5, min_days: int = 100,
                  min_news: float = 0.5) -> DataFrame:
    """Per ticker and year with text: post days, posts per post day, headlines per day, and the verdict."""
    year = F.year("date")
    days_in_year = F.when(((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0), 366).otherwise(365)
    is_post = F.col("source") == "post"
    g = (daily.withColumn("year", year).withColumn("days", days_in_year)
         .groupBy("ticker", "year")
         .agg(F.count_if(is_post & (F.col("n") > 0)).alias("post_days"),
              F.sum(F.when(is_post, F.col("n")).otherwise(0)).alias("posts"),
              F.sum(F.when(~is_post, F.col("n")).otherwise(0)).alias("headlines"),
              F.first("days").alias("days")))
    ppd = F.try_divide(F.col("posts").cast("double"), F.col("post_days").cast("double"))
    npd = F.col("headlines") / F.col("days")
    out = g.select("ticker", F.col("year").cast("int").alias("year"), "post_days",
                   ppd.alias("posts_per_day"), npd.alias("news_per_day"))
    passes = (F.coalesce(F.col("posts_per_day") >= min_daily, F.lit(False))
              & (F.col("post_days") >= min_days)
              & F.coalesce(F.col("news_per_day") >= min_news, F.lit(False)))
    return out.withColumn("passes", passes)


def sector_signals(post_tags: DataFrame, singles: DataFrame) -> DataFrame:
    """Daily posts, mean sentiment and authors by sector and by industry, a post once per group.

    ``post_tags``: line_id, ticker, date, sentiment, username. ``singles``:
    tickers listed once with sector and industry (a small dimension).
    """
    dims = singles.select("ticker", "sector", "industry")
    grouped = (post_tags.join(dims, "ticker")
               .select("line_id", "date", "sentiment", "username",
                       F.explode(F.array(
                           F.struct(F.lit("sector").alias("level"), F.col("sector").alias("grp")),
                           F.struct(F.lit("industry").alias("level"), F.col("industry").alias("grp"))))
                       .alias("g"))
               .select("line_id", "date", "sentiment", "username", "g.level", "g.grp")
               .where(F.col("grp").isNotNull()))
    once = (grouped.groupBy("level", "grp", "line_id")
            .agg(F.first("date").alias("date"), F.first("sentiment").alias("sentiment"),
                 F.first("username").alias("username")))
    return (once.groupBy("level", "grp", "date")
            .agg(F.count("*").alias("posts"), F.avg("sentiment").alias("mean_sentiment"),
                 F.count_distinct("username").alias("authors")))


def text_to_business_day(tags: DataFrame, start: dt.date = CALENDAR_START,
                         end: dt.date = CALENDAR_END) -> DataFrame:
    """Move weekend texts to the next business day and drop those off the calendar."""
    bday = next_business_day(F.col("date"))
    return (tags.withColumn("date", bday)
            .where((F.col("date") >= F.lit(start)) & (F.col("date") <= F.lit(end))))


def tagged_texts(post_tags: DataFrame, headline_tags: DataFrame) -> DataFrame:
    """Tagged posts and headlines as one table without their texts; only posts have author and engagement."""
    shared = ["source", "line_id", "ticker", "date", "sentiment"]
    heads = headline_tags.select(*shared, F.lit(None).cast("string").alias("username"),
                                 F.lit(None).cast("int").alias("retweets"), F.lit(None).cast("int").alias("favorites"))
    return post_tags.select(*shared, "username", "retweets", "favorites").unionByName(heads)


def daily_text_signals(tagged: DataFrame) -> DataFrame:
    """Per ticker and date: post and headline counts and sentiment, authors, engagement.

    ``tagged`` has the columns of ``tagged_texts``. One aggregation serves both sources, so the
    rows are shuffled once.
    """
    p = F.col("source") == "post"
    return (tagged.groupBy("ticker", "date")
            .agg(F.count_if(p).alias("post_count"),
                 F.avg(F.when(p, F.col("sentiment"))).alias("post_sentiment"),
                 F.count_if(~p).alias("headline_count"),
                 F.avg(F.when(~p, F.col("sentiment"))).alias("headline_sentiment"),
                 F.count_distinct(F.when(p, F.col("username"))).alias("authors"),
                 F.sum(F.when(p, F.col("retweets"))).cast("bigint").alias("retweets"),
                 F.sum(F.when(p, F.col("favorites"))).cast("bigint").alias("favorites")))


SIGNAL_COLUMNS = ["ticker", "date", "post_count", "post_sentiment", "headline_count",
                  "headline_sentiment", "authors", "retweets", "favorites", "adj_close",
                  "is_filled", "ret"]


def signal_table(series: DataFrame, text: DataFrame) -> DataFrame:
    """Price series (ticker, date, day_index, adj_close, is_filled, ret) left-joined to text signals.

    Quiet days get zero counts and NULL sentiment.
    """
    j = series.join(text, ["ticker", "date"], "left")
    zero = F.lit(0).cast("bigint")
    return j.select(
        "ticker", "date", "day_index",
        F.coalesce("post_count", zero).alias("post_count"), "post_sentiment",
        F.coalesce("headline_count", zero).alias("headline_count"), "headline_sentiment",
        F.coalesce("authors", zero).alias("authors"),
        F.coalesce("retweets", zero).alias("retweets"),
        F.coalesce("favorites", zero).alias("favorites"),
        "adj_close", "is_filled", "ret")


def relation_curves(signals: DataFrame, grain: str = "week") -> DataFrame:
    """Per ticker and day, week or month: text volume and tone, last close and compounded return."""
    if grain not in ("day", "week", "month"):
        raise ValueError(f"unknown grain {grain!r}")
    start = F.col("date") if grain == "day" else F.to_date(F.date_trunc(grain, F.col("date")))
    weighted = F.when(F.col("post_sentiment").isNotNull(), F.col("post_count"))
    g = (signals.withColumn("period", start).groupBy("ticker", "period")
         .agg(F.sum("post_count").alias("posts"), F.sum("headline_count").alias("headlines"),
              F.sum(weighted * F.col("post_sentiment")).alias("_ws"),
              F.sum(weighted).alias("_w"),
              F.max_by(F.col("adj_close"), F.when(F.col("adj_close").isNotNull(), F.col("date")))
              .alias("last_close"),
              F.product(F.lit(1.0) + F.col("ret")).alias("_growth"),
              F.count("ret").alias("_nret")))
    ret = F.when(F.col("_nret") > 0, F.col("_growth") - 1)
    return g.select("ticker", F.col("period").alias(f"{grain}_start"), "posts", "headlines",
                    F.try_divide(F.col("_ws"), F.col("_w").cast("double")).alias("post_sentiment"),
                    "last_close", ret.alias(f"{grain}_return"))


def top_k(totals: DataFrame, key: str, value: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest ``value``, ties by ``key`` ascending, ranked from 1."""
    top = totals.orderBy(F.col(value).desc(), F.col(key).asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col(value).desc(), F.col(key).asc()))
    return top.select(rank.cast("int").alias("rank"), key, value)


def spotlight(attention: DataFrame, as_of: dt.date = dt.date(2018, 3, 31), days: int = 7,
              k: int = 10) -> DataFrame:
    """Tickers with the most mentions over dates in ``(as_of - days, as_of]``."""
    window = ((F.col("date") > F.date_sub(F.lit(as_of), days)) & (F.col("date") <= F.lit(as_of)))
    totals = (attention.where(window).groupBy("ticker")
              .agg(F.sum("mentions").cast("bigint").alias("mentions")))
    return top_k(totals, "ticker", "mentions", k)


def industry_spotlight(post_tags: DataFrame, singles: DataFrame,
                       as_of: dt.date = dt.date(2018, 3, 31), days: int = 7,
                       k: int = 10) -> DataFrame:
    """Industries with the most distinct tagged post lines in the trailing days."""
    window = ((F.col("date") > F.date_sub(F.lit(as_of), days)) & (F.col("date") <= F.lit(as_of)))
    rows = (post_tags.where(window).join(singles.select("ticker", "industry"), "ticker")
            .where(F.col("industry").isNotNull()))
    totals = (rows.groupBy("industry")
              .agg(F.count_distinct("line_id").cast("bigint").alias("mentions")))
    return top_k(totals, "industry", "mentions", k)


def attention_spikes(attention: DataFrame, lookback: int = 30, min_z: float = 3.0) -> DataFrame:
    """Days whose mentions sit ``min_z`` population deviations above the previous ``lookback`` days.

    Each ticker's daily series is completed with zeros between its first and
    last mention by generating the dates per ticker and re-aggregating, with
    no join.
    """
    spans = attention.groupBy("ticker").agg(F.min("date").alias("a"), F.max("date").alias("b"))
    grid = spans.select("ticker", F.explode(F.sequence("a", "b")).alias("date"),
                        F.lit(0).cast("bigint").alias("mentions"))
    dense = (grid.unionByName(attention.select("ticker", "date", F.col("mentions").cast("bigint")))
             .repartition("ticker")
             .groupBy("ticker", "date").agg(F.sum("mentions").alias("mentions")))
    w = Window.partitionBy("ticker").orderBy("date").rowsBetween(-lookback, -1)
    m, exact = F.col("mentions"), F.col("mentions").cast("decimal(19,0)")
    scored = dense.select("ticker", "date", "mentions",
                          F.count("*").over(w).alias("n"), F.sum(m).over(w).alias("s"),
                          F.sum(exact * exact).over(w).alias("q"))
    # With n previous counts of sum s and square sum q, z = (n*m - s) / sqrt(n*q - s*s);
    # the test z >= min_z is made on these integers, so it is exact at the threshold.
    # Their products outgrow 64 bits at about 10^8 mentions a day, hence the decimals.
    n, s = F.col("n").cast("decimal(10,0)"), F.col("s").cast("decimal(19,0)")
    dev = (n * exact - s).cast("decimal(19,0)")
    spread = n * F.col("q").cast("decimal(28,0)") - s * s
    keep = ((F.col("n") >= lookback) & (spread > 0) & (dev >= 0)
            & ((dev * dev).cast("double") >= F.lit(min_z * min_z) * spread.cast("double")))
    return (scored.where(keep)
            .select("ticker", "date", "mentions", (F.col("s") / F.col("n")).alias("base"),
                    (dev / F.sqrt(spread.cast("double"))).alias("z")))


def _pearson(x: Column, y: Column) -> Column:
    """Population correlation; NULL for fewer than 3 pairs or a constant side."""
    n = F.count(F.when(x.isNotNull() & y.isNotNull(), F.lit(1)))
    return F.when((n >= 3) & (F.var_pop(x) > 0) & (F.var_pop(y) > 0),
                  F.covar_pop(x, y) / F.sqrt(F.var_pop(x) * F.var_pop(y)))


def _pairs_only(x: Column, y: Column) -> tuple[Column, Column]:
    both = x.isNotNull() & y.isNotNull()
    return F.when(both, x), F.when(both, y)


def sentiment_return_correlation(signals: DataFrame) -> DataFrame:
    """Per ticker: correlation of post sentiment with the same-day and next-day return."""
    w = Window.partitionBy("ticker").orderBy("day_index")
    s = signals.select("ticker", "post_sentiment", "ret",
                       F.lead("ret", 1).over(w).alias("next_ret"))
    xs, ys = _pairs_only(F.col("post_sentiment"), F.col("ret"))
    xn, yn = _pairs_only(F.col("post_sentiment"), F.col("next_ret"))
    return s.groupBy("ticker").agg(
        F.count(xs).alias("n_same"), _pearson(xs, ys).alias("corr_same"),
        F.count(xn).alias("n_next"), _pearson(xn, yn).alias("corr_next"))


def lead_lag_correlation(signals: DataFrame, max_lag: int = 5) -> DataFrame:
    """Pooled correlation of post sentiment on day i with the return on day i + k."""
    w = Window.partitionBy("ticker").orderBy("day_index")
    lags = list(range(-max_lag, max_lag + 1))

    def shifted(k: int) -> Column:
        if k > 0:
            return F.lead("ret", k).over(w)
        if k < 0:
            return F.lag("ret", -k).over(w)
        return F.col("ret")

    shifted_cols = [shifted(k).alias(f"_r{i}") for i, k in enumerate(lags)]
    wide = signals.select("post_sentiment", *shifted_cols)
    pairs = wide.select("post_sentiment", F.explode(F.array(*[
        F.struct(F.lit(k).alias("lag"), F.col(f"_r{i}").alias("r")) for i, k in enumerate(lags)]))
        .alias("p"))
    pairs = pairs.select(F.col("p.lag").alias("lag"), F.col("post_sentiment").alias("x"),
                         F.col("p.r").alias("y")).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    return (pairs.groupBy("lag").agg(F.count("*").alias("pairs"),
                                     _pearson(F.col("x"), F.col("y")).alias("corr"))
            .select(F.col("lag").cast("int").alias("lag"), "pairs", "corr"))


def sector_returns(returns: DataFrame, singles: DataFrame) -> DataFrame:
    """Equal-weighted mean daily return of each sector's singly-listed tickers."""
    dims = singles.where(F.col("sector").isNotNull()).select("ticker", "sector")
    return (returns.where(F.col("ret").isNotNull()).join(dims, "ticker")
            .groupBy("sector", "date")
            .agg(F.count("*").alias("tickers"), F.avg("ret").alias("mean_ret")))


def text_tone_drift(labelled: DataFrame) -> DataFrame:
    """Monthly count and share of posts per sentiment label (``labelled``: date, label)."""
    month = F.trunc(F.col("date"), "month")
    g = labelled.groupBy(month.alias("month_start"), "label").agg(F.count("*").alias("posts"))
    total = F.sum("posts").over(Window.partitionBy("month_start"))
    return g.withColumn("share", F.col("posts") / total)


# Reference SQL (DuckDB): attention per ticker and date from tagged valid posts.
DAILY_ATTENTION_SQL = f"""
SELECT t.ticker, t.date, count(*) AS mentions, count(DISTINCT p.username) AS authors,
       CAST(sum(p.retweets) AS BIGINT) AS retweets, CAST(sum(p.favorites) AS BIGINT) AS favorites
FROM ({TAG_MENTIONS_SQL}) t JOIN ({VALID_POSTS_SQL}) p ON p.line_id = t.line_id
WHERE t.source = 'post'
GROUP BY t.ticker, t.date
"""

# Reference SQL: headline lines, distinct articles and hosts, and mean sentiment per ticker and day.
HEADLINE_ATTENTION_SQL = f"""
WITH u AS (SELECT line_id, nullif(replace(string_split(line, chr(9))[4], '"', ''), '') AS url
           FROM headline_lines),
h AS (SELECT line_id, url,
             lower(nullif(regexp_extract(url, '{HOST_PATTERN}', 1), '')) AS host FROM u)
SELECT t.ticker, t.date, count(*) AS headlines, count(DISTINCT h.url) AS articles,
       count(DISTINCT h.host) AS sources, avg(s.sentiment) AS mean_sentiment
FROM ({TAG_MENTIONS_SQL}) t JOIN h ON h.line_id = t.line_id
JOIN ({HEADLINE_SENTIMENT_SQL}) s ON s.line_id = t.line_id
WHERE t.source = 'headline'
GROUP BY t.ticker, t.date
"""

# Reference SQL: sentiment sums, means and counts per ticker, source and date.
DAILY_SENTIMENT_SQL = f"""
WITH s AS (
  SELECT 'post' AS source, line_id, sentiment FROM ({POST_SENTIMENT_SQL})
  UNION ALL
  SELECT 'headline' AS source, line_id, sentiment FROM ({HEADLINE_SENTIMENT_SQL})
)
SELECT t.ticker, t.source, t.date, count(*) AS n, count(s.sentiment) AS scored,
       sum(s.sentiment) AS total, sum(s.sentiment) / NULLIF(count(s.sentiment), 0) AS mean
FROM ({TAG_MENTIONS_SQL}) t JOIN s ON s.source = t.source AND s.line_id = t.line_id
GROUP BY t.ticker, t.source, t.date
"""


# Reference SQL: tickers listed exactly once, with their sector and industry.
SINGLE_LISTINGS_SQL = f"""
SELECT ticker, any_value(sector) AS sector, any_value(industry) AS industry
FROM ({LISTINGS_SQL}) GROUP BY ticker HAVING count(*) = 1
"""

# Reference SQL: one row per ticker with prices and business day, with text signals.
DAILY_SIGNALS_SQL = f"""
WITH f AS (SELECT *, lag(adj_close) OVER (PARTITION BY ticker ORDER BY day_index) AS prev
           FROM ({FILLED_PRICES_SQL})),
r AS (SELECT ticker, date, day_index, adj_close, is_filled,
             CASE WHEN adj_close IS NULL OR prev IS NULL OR prev = 0 THEN NULL
                  ELSE adj_close / prev - 1 END AS ret FROM f),
sent AS (
  SELECT 'post' AS source, line_id, sentiment FROM ({POST_SENTIMENT_SQL})
  UNION ALL SELECT 'headline', line_id, sentiment FROM ({HEADLINE_SENTIMENT_SQL})
),
tt AS (
  SELECT t.ticker, t.source, s.sentiment, p.username, p.retweets, p.favorites,
         CASE isodow(t.date) WHEN 6 THEN t.date + 2 WHEN 7 THEN t.date + 1 ELSE t.date END AS bday
  FROM ({TAG_MENTIONS_SQL}) t JOIN sent s ON s.source = t.source AND s.line_id = t.line_id
  LEFT JOIN ({VALID_POSTS_SQL}) p ON t.source = 'post' AND p.line_id = t.line_id
),
agg AS (
  SELECT ticker, bday AS date,
    count(*) FILTER (WHERE source = 'post') AS post_count,
    avg(sentiment) FILTER (WHERE source = 'post') AS post_sentiment,
    count(*) FILTER (WHERE source = 'headline') AS headline_count,
    avg(sentiment) FILTER (WHERE source = 'headline') AS headline_sentiment,
    count(DISTINCT username) FILTER (WHERE source = 'post') AS authors,
    CAST(sum(retweets) FILTER (WHERE source = 'post') AS BIGINT) AS retweets,
    CAST(sum(favorites) FILTER (WHERE source = 'post') AS BIGINT) AS favorites
  FROM tt WHERE bday >= DATE '2010-01-04' AND bday <= DATE '2018-03-31' GROUP BY ticker, bday
)
SELECT r.ticker, r.date, r.day_index, coalesce(a.post_count, 0) AS post_count, a.post_sentiment,
       coalesce(a.headline_count, 0) AS headline_count, a.headline_sentiment,
       coalesce(a.authors, 0) AS authors, coalesce(a.retweets, 0) AS retweets,
       coalesce(a.favorites, 0) AS favorites, r.adj_close, r.is_filled, r.ret
FROM r LEFT JOIN agg a ON a.ticker = r.ticker AND a.date = r.date
"""


def _curves_sql(unit: str) -> str:
    return f"""
SELECT ticker, CAST(date_trunc('{unit}', date) AS DATE) AS {unit}_start,
  sum(post_count) AS posts, sum(headline_count) AS headlines,
  sum(post_count * post_sentiment) / sum(CASE WHEN post_sentiment IS NOT NULL THEN post_count END)
    AS post_sentiment,
  arg_max(adj_close, date) FILTER (WHERE adj_close IS NOT NULL) AS last_close,
  CASE WHEN count(ret) > 0 THEN product(1 + ret) - 1 END AS {unit}_return
FROM ({DAILY_SIGNALS_SQL}) GROUP BY 1, 2
"""


# Reference SQL: weekly curves per ticker.
WEEKLY_CURVES_SQL = _curves_sql("week")
# Reference SQL: monthly curves per ticker.
MONTHLY_CURVES_SQL = _curves_sql("month")


def _pearson_sql(x: str, y: str) -> str:
    return (f"CASE WHEN count({x}) >= 3 AND var_pop({x}) > 0 AND var_pop({y}) > 0 "
            f"THEN covar_pop({x}, {y}) / sqrt(var_pop({x}) * var_pop({y})) END")


# Reference SQL: per ticker, sentiment against same-day and next-day returns.
SENTIMENT_RETURN_CORRELATION_SQL = f"""
WITH d AS (SELECT ticker, post_sentiment AS s, ret,
                  lead(ret) OVER (PARTITION BY ticker ORDER BY day_index) AS next_ret
           FROM ({DAILY_SIGNALS_SQL})),
p AS (SELECT ticker,
        CASE WHEN s IS NOT NULL AND ret IS NOT NULL THEN s END AS xs,
        CASE WHEN s IS NOT NULL AND ret IS NOT NULL THEN ret END AS ys,
        CASE WHEN s IS NOT NULL AND next_ret IS NOT NULL THEN s END AS xn,
        CASE WHEN s IS NOT NULL AND next_ret IS NOT NULL THEN next_ret END AS yn FROM d)
SELECT ticker, count(xs) AS n_same, {_pearson_sql('xs', 'ys')} AS corr_same,
       count(xn) AS n_next, {_pearson_sql('xn', 'yn')} AS corr_next
FROM p GROUP BY ticker
"""

# Reference SQL: pooled correlation of sentiment with the return k business days later.
LEAD_LAG_CORRELATION_SQL = f"""
WITH d AS (SELECT ticker, day_index, post_sentiment, ret FROM ({DAILY_SIGNALS_SQL})),
k AS (SELECT CAST(range AS INTEGER) AS lag FROM range(-5, 6)),
p AS (SELECT k.lag, a.post_sentiment AS x, b.ret AS y
      FROM d a CROSS JOIN k JOIN d b ON b.ticker = a.ticker AND b.day_index = a.day_index + k.lag
      WHERE a.post_sentiment IS NOT NULL AND b.ret IS NOT NULL)
SELECT lag, count(*) AS pairs, {_pearson_sql('x', 'y')} AS corr FROM p GROUP BY lag
"""

# Reference SQL: per ticker and year, whether there is enough text.
COVERAGE_GATE_SQL = f"""
WITH y AS (
  SELECT ticker, year(date) AS year,
         count(*) FILTER (WHERE source = 'post' AND n > 0) AS post_days,
         coalesce(sum(n) FILTER (WHERE source = 'post'), 0) AS posts,
         coalesce(sum(n) FILTER (WHERE source = 'headline'), 0) AS headlines
  FROM ({DAILY_SENTIMENT_SQL}) GROUP BY 1, 2
), r AS (
  SELECT ticker, CAST(year AS INTEGER) AS year, post_days,
         CASE WHEN post_days > 0 THEN posts / post_days END AS posts_per_day,
         headlines / CASE WHEN (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0 THEN 366 ELSE 365 END
           AS news_per_day
  FROM y
)
SELECT *, coalesce(posts_per_day >= 5, false) AND post_days >= 100 AND coalesce(news_per_day >= 0.5, false)
          AS passes
FROM r
"""

# Reference SQL: daily posts, sentiment and authors per sector and per industry.
SECTOR_SIGNALS_SQL = f"""
WITH t AS (SELECT line_id, ticker, date FROM ({TAG_MENTIONS_SQL}) WHERE source = 'post'),
l AS ({SINGLE_LISTINGS_SQL}),
g AS (
  SELECT 'sector' AS level, l.sector AS grp, t.line_id, t.date FROM t JOIN l ON l.ticker = t.ticker
  WHERE l.sector IS NOT NULL
  UNION
  SELECT 'industry', l.industry, t.line_id, t.date FROM t JOIN l ON l.ticker = t.ticker
  WHERE l.industry IS NOT NULL
)
SELECT g.level, g.grp, g.date, count(*) AS posts, avg(s.sentiment) AS mean_sentiment,
       count(DISTINCT p.username) AS authors
FROM g JOIN ({POST_SENTIMENT_SQL}) s ON s.line_id = g.line_id JOIN ({VALID_POSTS_SQL}) p ON p.line_id = g.line_id
GROUP BY 1, 2, 3
"""

# Reference SQL: equal-weighted daily return per sector.
SECTOR_RETURNS_SQL = f"""
SELECT l.sector, r.date, count(*) AS tickers, avg(r.ret) AS mean_ret
FROM ({RETURN_RATES_SQL}) r JOIN ({SINGLE_LISTINGS_SQL}) l ON l.ticker = r.ticker
WHERE r.ret IS NOT NULL AND l.sector IS NOT NULL GROUP BY 1, 2
"""

# Reference SQL: the ten most mentioned tickers over the seven days up to 2018-03-31.
SPOTLIGHT_SQL = f"""
WITH t AS (SELECT ticker, CAST(sum(mentions) AS BIGINT) AS mentions FROM ({DAILY_ATTENTION_SQL})
           WHERE date > DATE '2018-03-31' - 7 AND date <= DATE '2018-03-31' GROUP BY ticker)
SELECT CAST(row_number() OVER (ORDER BY mentions DESC, ticker) AS INTEGER) AS rank, ticker, mentions
FROM t ORDER BY mentions DESC, ticker LIMIT 10
"""

# Reference SQL: the ten industries with most distinct tagged posts over the same days.
INDUSTRY_SPOTLIGHT_SQL = f"""
WITH t AS (
  SELECT l.industry, count(DISTINCT g.line_id) AS mentions
  FROM ({TAG_MENTIONS_SQL}) g JOIN ({SINGLE_LISTINGS_SQL}) l ON l.ticker = g.ticker
  WHERE g.source = 'post' AND l.industry IS NOT NULL
    AND g.date > DATE '2018-03-31' - 7 AND g.date <= DATE '2018-03-31'
  GROUP BY l.industry
)
SELECT CAST(row_number() OVER (ORDER BY mentions DESC, industry) AS INTEGER) AS rank, industry, mentions
FROM t ORDER BY mentions DESC, industry LIMIT 10
"""

# Reference SQL: days whose mentions are at least three deviations above the previous 30 days.
ATTENTION_SPIKES_SQL = f"""
WITH a AS ({DAILY_ATTENTION_SQL}),
s AS (SELECT ticker, min(date) AS lo, max(date) AS hi FROM a GROUP BY ticker),
g AS (SELECT ticker, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM s),
d AS (SELECT g.ticker, g.date, coalesce(a.mentions, 0) AS mentions FROM g
      LEFT JOIN a ON a.ticker = g.ticker AND a.date = g.date),
w AS (SELECT *, count(*) OVER p AS n, sum(mentions) OVER p AS s, sum(mentions * mentions) OVER p AS q
      FROM d WINDOW p AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING))
SELECT ticker, date, mentions, s / n AS base, (n * mentions - s) / sqrt(n * q - s * s) AS z
FROM w WHERE n >= 30 AND n * q - s * s > 0 AND n * mentions - s >= 0
  AND (n * mentions - s) * (n * mentions - s) >= 9 * (n * q - s * s)
"""

# Reference SQL: tickers holding at least 1% of all tags, with their exact share.
TOP_MENTIONED_SQL = f"""
WITH c AS (SELECT ticker, count(*) AS n FROM ({TAG_MENTIONS_SQL}) GROUP BY ticker)
SELECT ticker, n / sum(n) OVER () AS share_approx FROM c QUALIFY n / sum(n) OVER () >= 0.01
"""
