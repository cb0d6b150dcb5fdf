"""Daily price files ``stock_dataset/<exchange>/<SYMBOL>.csv``.

The symbol is in the file name only and may be URL-encoded (``%5E`` for ``^``).
Rows are ``Date,Open,High,Low,Close,Adj Close,Volume``; only the date, the
adjusted close and the volume are read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.functions.text import split_once

DEFAULT_START = dt.date(2010, 1, 1)
DEFAULT_END = dt.date(2018, 4, 1)

PRICE_COLUMNS = ["line_id", "exchange", "ticker", "date", "adj_close", "volume"]


def parse_price_lines(raw: DataFrame) -> DataFrame:
    """Non-header price lines with typed fields and a ``reason`` (``ok``, ``date``, ``price``)."""
    split = raw.select("line_id", "path", "line", split_once(F.col("line"), ","))
    fields = F.col("_f")
    parts = split.select("line_id", "path", "line", F.get(fields, 0).alias("_f0"),
                         F.get(fields, 5).alias("_f5"), F.get(fields, 6).alias("_f6"))
    f0 = F.col("_f0")
    typed = parts.where(f0.isNull() | (f0 != "Date")).select(
        "line_id", "path", "line",
        F.try_to_date(F.substring(f0, 1, 10), "yyyy-MM-dd").alias("date"),
        F.col("_f5").try_cast("double").alias("adj_close"),
        F.col("_f6").try_cast("bigint").alias("volume"))
    price = F.col("adj_close")
    finite = price.isNotNull() & ~F.isnan(price) & (F.abs(price) != F.lit(float("inf")))
    reason = F.when(F.col("date").isNull(), "date").when(~finite, "price").otherwise("ok")
    return typed.select(
        "line_id", "line",
        reason.alias("reason"),
        F.regexp_extract("path", r"([^/]+)/[^/]+$", 1).alias("exchange"),
        F.try_url_decode(F.regexp_extract("path", r"([^/]+)\.csv$", 1)).alias("ticker"),
        "date", "adj_close", "volume")


def scan_prices(raw: DataFrame, start: dt.date | None = DEFAULT_START,
                end: dt.date | None = DEFAULT_END) -> DataFrame:
    """Valid price rows with ``date`` in ``[start, end)``; repeats and weekend rows stay."""
    parsed = parse_price_lines(raw).where(F.col("reason") == "ok")
    if start is not None:
        parsed = parsed.where(F.col("date") >= F.lit(start))
    if end is not None:
        parsed = parsed.where(F.col("date") < F.lit(end))
    return parsed.select(*PRICE_COLUMNS)


def price_rejects(raw: DataFrame) -> DataFrame:
    """Non-header price lines that do not parse, with ``date`` or ``price`` as reason."""
    return (parse_price_lines(raw).where(F.col("reason") != "ok")
            .select("line_id", "ticker", "line", "reason"))


# Reference SQL (DuckDB) over ``price_lines``: non-header lines, typed, with the reason.
PARSED_PRICE_LINES_SQL = r"""
WITH f AS (SELECT line_id, path, line, string_split(line, ',') AS a FROM price_lines),
g AS (
  SELECT *, CAST(try_strptime(substr(a[1], 1, 10), '%Y-%m-%d') AS DATE) AS d,
         TRY_CAST(a[6] AS DOUBLE) AS p
  FROM f WHERE a[1] IS NULL OR a[1] <> 'Date'
)
SELECT line_id, line,
  CASE WHEN d IS NULL THEN 'date' WHEN p IS NULL OR NOT isfinite(p) THEN 'price' ELSE 'ok' END AS reason,
  regexp_extract(path, '([^/]+)/[^/]+$', 1) AS exchange,
  url_decode(regexp_extract(path, '([^/]+)\.csv$', 1)) AS ticker,
  d AS date, p AS adj_close, TRY_CAST(a[7] AS BIGINT) AS volume
FROM g
"""

# Reference SQL: valid price rows in the default date range, the result of ``scan_prices``.
VALID_PRICES_SQL = f"""
SELECT line_id, exchange, ticker, date, adj_close, volume FROM ({PARSED_PRICE_LINES_SQL})
WHERE reason = 'ok' AND date >= DATE '2010-01-01' AND date < DATE '2018-04-01'
"""

# Reference SQL: rejected non-header price lines.
PRICE_REJECTS_SQL = f"""
SELECT line_id, ticker, line, reason FROM ({PARSED_PRICE_LINES_SQL}) WHERE reason <> 'ok'
"""
