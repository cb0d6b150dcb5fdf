"""Business-day price series: calendar, alignment, linear filling, returns, labels.

Every series is keyed by ticker and a dense business-day index, so a ticker's
window never holds more rows than the calendar has days, however large the
input grows. Alignment needs no join: each ticker's calendar is generated
with ``posexplode`` and unioned with the observations, then one aggregation
per (ticker, date) does the alignment. The data is hash-partitioned by ticker
once and that partitioning serves the aggregation and all windows after it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlens.sources.prices import VALID_PRICES_SQL

CALENDAR_START = dt.date(2010, 1, 4)
CALENDAR_END = dt.date(2018, 3, 31)


def calendar_days(start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> Column:
    """Array of the Monday-to-Friday dates from ``start`` to ``end`` inclusive."""
    return F.filter(F.sequence(F.lit(start), F.lit(end)), lambda d: F.weekday(d) < 5)


def business_days(spark: SparkSession, start: dt.date = CALENDAR_START,
                  end: dt.date = CALENDAR_END) -> DataFrame:
    """``(date, day_index)`` for every weekday in the range; no holiday list."""
    return (spark.range(1)
            .select(F.posexplode(calendar_days(start, end)).alias("day_index", "date"))
            .select("date", F.col("day_index").cast("int").alias("day_index")))


def next_business_day(date: Column) -> Column:
    """Saturday and Sunday move to the following Monday; weekdays stay."""
    wd = F.weekday(date)
    return F.when(wd == 5, F.date_add(date, 2)).when(wd == 6, F.date_add(date, 1)).otherwise(date)


def business_day_sql(date: str) -> str:
    """The same move as an expression of the reference SQL."""
    return f"CAST({date} + CASE isodow({date}) WHEN 6 THEN 2 WHEN 7 THEN 1 ELSE 0 END AS DATE)"


def align_to_calendar(prices: DataFrame, start: dt.date = CALENDAR_START,
                      end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per ticker with any valid row and per calendar day.

    ``adj_close`` is the mean of the ticker's values on that date, NULL when
    none; observations off the calendar are dropped.
    """
    obs = prices.select("ticker", "date", F.lit(None).cast("int").alias("day_index"),
                        F.col("adj_close").cast("double").alias("adj_close"))
    grid = (prices.select("ticker").distinct()
            .select("ticker", F.posexplode(calendar_days(start, end)).alias("day_index", "date"))
            .select("ticker", "date", F.col("day_index").cast("int").alias("day_index"),
                    F.lit(None).cast("double").alias("adj_close")))
    return (grid.unionByName(obs)
            .repartition("ticker")
            .groupBy("ticker", "date")
            .agg(F.max("day_index").alias("day_index"), F.avg("adj_close").alias("adj_close"))
            .where(F.col("day_index").isNotNull()))


def _by_ticker(descending: bool = False) -> Window:
    order = F.col("day_index").desc() if descending else F.col("day_index")
    return (Window.partitionBy("ticker").orderBy(order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))


def fill_linear(aligned: DataFrame) -> DataFrame:
    """Fill interior gaps on a straight line over the business-day index.

    The nearest earlier and later observations come from running frames in
    ascending and descending order (both linear in the series length).
    Leading and trailing gaps stay NULL; ``is_filled`` marks interpolated days.
    """
    point = F.when(F.col("adj_close").isNotNull(),
                   F.struct(F.col("day_index").alias("i"), F.col("adj_close").alias("p")))
    prev = F.last(point, ignorenulls=True).over(_by_ticker())
    nxt = F.last(point, ignorenulls=True).over(_by_ticker(descending=True))
    with_ends = aligned.withColumn("_prev", prev).withColumn("_next", nxt)
    i0, p0 = F.col("_prev.i"), F.col("_prev.p")
    i1, p1 = F.col("_next.i"), F.col("_next.p")
    interp = p0 + (p1 - p0) * (F.col("day_index") - i0) / (i1 - i0)
    gap = F.col("adj_close").isNull() & F.col("_prev").isNotNull() & F.col("_next").isNotNull()
    return with_ends.select(
        "ticker", "date", "day_index",
        F.when(gap, interp).otherwise(F.col("adj_close")).alias("adj_close"),
        gap.alias("is_filled"))


def _in_order() -> Window:
    return Window.partitionBy("ticker").orderBy("day_index")


def with_returns(filled: DataFrame) -> DataFrame:
    """Add ``ret = p[i] / p[i-1] - 1`` (NULL when either is NULL or p[i-1] is 0)."""
    prev = F.lag("adj_close").over(_in_order())
    return filled.withColumn("ret", F.try_divide(F.col("adj_close"), prev) - 1)


def return_rates(filled: DataFrame) -> DataFrame:
    """Simple daily returns, without each ticker's first calendar day."""
    return (with_returns(filled).where(F.col("day_index") > 0)
            .select("ticker", "date", "ret"))


def with_direction_label(filled: DataFrame, horizon: int = 1) -> DataFrame:
    """Add ``label``: 1 if the price ``horizon`` days later is higher, 0 if not, from observed prices only."""
    observed = F.col("adj_close").isNotNull() & ~F.col("is_filled")
    obs_price = F.when(observed, F.col("adj_close"))
    later = F.lead(obs_price, horizon).over(_in_order())
    label = F.when(obs_price.isNotNull() & later.isNotNull(),
                   F.when(later > obs_price, 1).otherwise(0))
    return filled.withColumn("label", label.cast("int"))


def direction_label(filled: DataFrame, horizon: int = 1) -> DataFrame:
    return with_direction_label(filled, horizon).select("ticker", "date", "label")


def next_day_gains(aligned: DataFrame) -> DataFrame:
    """``ticker, date, gain``: next business day's price / price - 1, where both are observed and the first is above 0."""
    later = F.lead("adj_close").over(_in_order())
    gain = F.when(F.col("adj_close") > 0, later / F.col("adj_close") - 1)
    return aligned.select("ticker", "date", gain.alias("gain")).where(F.col("gain").isNotNull())


def price_gaps(aligned: DataFrame) -> DataFrame:
    """Runs of consecutive calendar days without a price, per ticker.

    ``kind`` is ``interior`` for runs between two observations (the days that
    ``fill_linear`` interpolates), ``leading`` or ``trailing`` before the first
    or after the last observation, and ``unobserved`` when the ticker has no
    price on the calendar at all. Runs are found with the gaps-and-islands
    rule (day index minus row number within the missing days is constant
    along a run); all windows stay within one ticker's calendar.
    """
    missing = F.col("adj_close").isNull()
    per_ticker = Window.partitionBy("ticker")
    first_obs = F.min(F.when(~missing, F.col("day_index"))).over(per_ticker)
    last_obs = F.max(F.when(~missing, F.col("day_index"))).over(per_ticker)
    run = F.col("day_index") - F.row_number().over(Window.partitionBy("ticker").orderBy("day_index"))
    marked = (aligned.select("ticker", "date", "day_index", "adj_close",
                             first_obs.alias("_first"), last_obs.alias("_last"))
              .where(missing).withColumn("_run", run))
    runs = (marked.groupBy("ticker", "_run")
            .agg(F.min("date").alias("gap_start"), F.max("date").alias("gap_end"),
                 F.count("*").alias("days"), F.min("day_index").alias("_i0"),
                 F.max("day_index").alias("_i1"), F.first("_first").alias("_first"),
                 F.first("_last").alias("_last")))
    kind = (F.when(F.col("_first").isNull(), "unobserved")
            .when(F.col("_i1") < F.col("_first"), "leading")
            .when(F.col("_i0") > F.col("_last"), "trailing")
            .otherwise("interior"))
    return runs.select("ticker", "gap_start", "gap_end", "days", kind.alias("kind"))


def series_count(aligned: DataFrame) -> DataFrame:
    """Distinct series, all points, observed and missing points, in one row."""
    return aligned.agg(
        F.count_distinct("ticker").alias("series"),
        F.count("*").alias("points"),
        F.count("adj_close").alias("observed"),
        F.count_if(F.col("adj_close").isNull()).alias("missing"))


# Reference SQL (DuckDB): every ticker with a valid row on every weekday of the default calendar.
ALIGNED_PRICES_SQL = f"""
WITH cal AS (
  SELECT CAST(d AS DATE) AS date, CAST(row_number() OVER (ORDER BY d) - 1 AS INTEGER) AS day_index
  FROM generate_series(TIMESTAMP '2010-01-04', TIMESTAMP '2018-03-31', INTERVAL 1 DAY) g(d)
  WHERE isodow(d) < 6
), p AS (SELECT * FROM ({VALID_PRICES_SQL})),
t AS (SELECT DISTINCT ticker FROM p),
obs AS (SELECT ticker, date, avg(adj_close) AS adj_close FROM p GROUP BY ticker, date)
SELECT t.ticker, cal.date, cal.day_index, obs.adj_close
FROM t CROSS JOIN cal LEFT JOIN obs ON obs.ticker = t.ticker AND obs.date = cal.date
"""

# Reference SQL: linear filling of interior gaps over the day index.
FILLED_PRICES_SQL = f"""
WITH a AS ({ALIGNED_PRICES_SQL}),
w AS (
  SELECT *,
    last_value(CASE WHEN adj_close IS NOT NULL THEN day_index END IGNORE NULLS) OVER up AS i0,
    last_value(adj_close IGNORE NULLS) OVER up AS p0,
    first_value(CASE WHEN adj_close IS NOT NULL THEN day_index END IGNORE NULLS) OVER down AS i1,
    first_value(adj_close IGNORE NULLS) OVER down AS p1
  FROM a
  WINDOW up AS (PARTITION BY ticker ORDER BY day_index ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         down AS (PARTITION BY ticker ORDER BY day_index ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT ticker, date, day_index,
  CASE WHEN adj_close IS NULL AND i0 IS NOT NULL AND i1 IS NOT NULL
       THEN p0 + (p1 - p0) * (day_index - i0) / (i1 - i0) ELSE adj_close END AS adj_close,
  (adj_close IS NULL AND i0 IS NOT NULL AND i1 IS NOT NULL) AS is_filled
FROM w
"""

# Reference SQL: simple returns on the filled series, without each ticker's day 0.
RETURN_RATES_SQL = f"""
WITH f AS (SELECT *, lag(adj_close) OVER (PARTITION BY ticker ORDER BY day_index) AS prev
           FROM ({FILLED_PRICES_SQL}))
SELECT ticker, date,
  CASE WHEN adj_close IS NULL OR prev IS NULL OR prev = 0 THEN NULL ELSE adj_close / prev - 1 END AS ret
FROM f WHERE day_index > 0
"""

# Reference SQL: next-day direction from observed prices only.
DIRECTION_LABEL_SQL = f"""
WITH f AS (
  SELECT ticker, date, day_index,
         CASE WHEN adj_close IS NOT NULL AND NOT is_filled THEN adj_close END AS obs
  FROM ({FILLED_PRICES_SQL})
), g AS (SELECT *, lead(obs) OVER (PARTITION BY ticker ORDER BY day_index) AS later FROM f)
SELECT ticker, date,
  CAST(CASE WHEN obs IS NOT NULL AND later IS NOT NULL THEN CASE WHEN later > obs THEN 1 ELSE 0 END END
       AS INTEGER) AS label
FROM g
"""

# Reference SQL: gain to the next business day where both prices are observed.
NEXT_DAY_GAINS_SQL = f"""
SELECT ticker, date, later / adj_close - 1 AS gain
FROM (SELECT *, lead(adj_close) OVER (PARTITION BY ticker ORDER BY day_index) AS later FROM ({ALIGNED_PRICES_SQL}))
WHERE adj_close > 0 AND later IS NOT NULL
"""

# Reference SQL: series, points, observed and missing points of the aligned table.
SERIES_COUNT_SQL = f"""
SELECT count(DISTINCT ticker) AS series, count(*) AS points, count(adj_close) AS observed,
       count(*) FILTER (WHERE adj_close IS NULL) AS missing
FROM ({ALIGNED_PRICES_SQL})
"""

# Reference SQL: runs of missing calendar days per ticker and their kind.
PRICE_GAPS_SQL = f"""
WITH a AS ({ALIGNED_PRICES_SQL}),
b AS (SELECT *, min(CASE WHEN adj_close IS NOT NULL THEN day_index END) OVER (PARTITION BY ticker) AS f,
                max(CASE WHEN adj_close IS NOT NULL THEN day_index END) OVER (PARTITION BY ticker) AS l
      FROM a),
m AS (SELECT *, day_index - row_number() OVER (PARTITION BY ticker ORDER BY day_index) AS run
      FROM b WHERE adj_close IS NULL),
r AS (SELECT ticker, run, min(date) AS gap_start, max(date) AS gap_end, count(*) AS days,
             min(day_index) AS i0, max(day_index) AS i1, any_value(f) AS f, any_value(l) AS l
      FROM m GROUP BY ticker, run)
SELECT ticker, gap_start, gap_end, days,
  CASE WHEN f IS NULL THEN 'unobserved' WHEN i1 < f THEN 'leading' WHEN i0 > l THEN 'trailing'
       ELSE 'interior' END AS kind
FROM r
"""
