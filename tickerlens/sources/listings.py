"""Exchange listing files ``"Symbol","Name","Sector","Industry"``, one per exchange."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LISTING_COLUMNS = ["line_id", "ticker", "company", "sector", "industry", "exchange"]


def _na_to_null(c):
    return F.when(c == "n/a", F.lit(None).cast("string")).otherwise(c)


def scan_listings(raw: DataFrame) -> DataFrame:
    """Listing rows: trimmed ticker, company, sector, industry and exchange.

    Lines are split on the three characters ``","``; lines with fewer than four
    parts and header lines (ticker ``Symbol``) are dropped. ``n/a`` sector or
    industry becomes NULL. The exchange is the file name without ``.csv``.
    A symbol listed twice stays twice.
    """
    parts = F.split(F.col("line"), '","', -1)
    ticker = F.trim(F.regexp_replace(F.get(parts, 0), '^"', ""))
    industry = F.regexp_replace(F.get(parts, 3), '"$', "")
    return (raw
            .where(F.size(parts) >= 4)
            .select(
                "line_id",
                ticker.alias("ticker"),
                F.get(parts, 1).alias("company"),
                _na_to_null(F.get(parts, 2)).alias("sector"),
                _na_to_null(industry).alias("industry"),
                F.regexp_extract("path", r"([^/]+)\.csv$", 1).alias("exchange"))
            .where(F.col("ticker") != "Symbol"))


def single_listings(listings: DataFrame) -> DataFrame:
    """Tickers listed exactly once, with that listing's fields."""
    return (listings.groupBy("ticker")
            .agg(F.count("*").alias("n"),
                 F.first("company").alias("company"),
                 F.first("sector").alias("sector"),
                 F.first("industry").alias("industry"),
                 F.first("exchange").alias("exchange"))
            .where(F.col("n") == 1)
            .drop("n"))


# Reference SQL (DuckDB): parsed listing rows, the result of ``scan_listings``.
LISTINGS_SQL = r"""
WITH f AS (SELECT line_id, path, string_split(line, '","') AS p FROM listing_lines),
g AS (
  SELECT line_id, trim(regexp_replace(p[1], '^"', '')) AS ticker, p[2] AS company,
         NULLIF(p[3], 'n/a') AS sector, NULLIF(regexp_replace(p[4], '"$', ''), 'n/a') AS industry,
         regexp_extract(path, '([^/]+)\.csv$', 1) AS exchange
  FROM f WHERE len(p) >= 4
)
SELECT * FROM g WHERE ticker <> 'Symbol'
"""
