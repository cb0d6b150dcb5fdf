"""News headline file: four tab-separated quoted fields, id, date, text and url.

The date field is ``"yyyyMMdd HH:mm"`` or ``"yyyyMMdd"``. Its eight date characters
make the date; ``published`` is the whole time in UTC, NULL where the field has none. A quoted empty text is a valid headline with text ``''``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlens.functions.text import split_once

HEADLINE_COLUMNS = ["line_id", "headline_id", "date", "text"]

# Scheme, then the host up to the first '/', ':', '?' or '#'.
HOST_PATTERN = "^[A-Za-z][A-Za-z0-9+.-]*://([^/:?#]+)"
# A date and time between two characters, usually quotes.
TIME_PATTERN = r"^(?s:.)([0-9]{8} [0-9]{2}:[0-9]{2})(?s:.)\z"


def _published(field: Column) -> Column:
    """The time between a field's first and last character, read as UTC; null without a real one."""
    time = F.regexp_extract(field, TIME_PATTERN, 1)
    return F.try_to_timestamp(F.concat(time, F.lit(" +0000")), F.lit("yyyyMMdd HH:mm Z"))


def parse_headline_lines(raw: DataFrame) -> DataFrame:
    """All headline lines with typed fields and a ``reason`` (``ok`` when valid)."""
    extra = [c for c in ("landed_at",) if c in raw.columns]
    split = raw.select("line_id", *extra, "line", split_once(F.col("line"), "\t"))
    fields = F.col("_f")
    parts = split.select("line_id", *extra, "line", F.size(fields).alias("_n"),
                         F.get(fields, 0).alias("_f0"), F.get(fields, 1).alias("_f1"),
                         F.get(fields, 2).alias("_f2"), F.get(fields, 3).alias("_f3"))
    f0, f1, f2 = F.col("_f0"), F.col("_f1"), F.col("_f2")
    dated = parts.withColumn("date", F.try_to_date(F.substring(f1, 2, 8), "yyyyMMdd"))
    reason = (F.when(F.col("_n") != 4, "fields")
              .when(F.length(f1) <= 8, "date_length")
              .when(F.length(f2) == 0, "text")
              .when(F.col("date").isNull(), "date")
              .otherwise("ok"))
    return dated.select(
        "line_id", *extra, "line",
        reason.alias("reason"),
        F.regexp_replace(f0, '"', "").alias("headline_id"),
        "date",
        _published(f1).alias("published"),
        f2.substr(F.lit(2), F.greatest(F.length(f2) - 2, F.lit(0))).alias("text"),
        F.nullif(F.regexp_replace(F.col("_f3"), '"', ""), F.lit("")).alias("url"),
    )


def news_host(url: Column) -> Column:
    """Lower-cased host of a ``scheme://host/...`` url; null when there is none."""
    host = F.regexp_extract(url, HOST_PATTERN, 1)
    return F.when(host != "", F.lower(host))


def scan_headlines(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid headlines, one row per valid line (exact repeats stay)."""
    parsed = parse_headline_lines(raw)
    return parsed.where(F.col("reason") == "ok").select(*HEADLINE_COLUMNS, *keep)


def headline_rejects(raw: DataFrame) -> DataFrame:
    """Headline lines that ``scan_headlines`` does not accept, with the reason."""
    parsed = parse_headline_lines(raw)
    return parsed.where(F.col("reason") != "ok").select("line_id", "line", "reason")


# Reference SQL (DuckDB) over ``headline_lines``: typed fields and the first failed check.
PARSED_HEADLINE_LINES_SQL = r"""
WITH f AS (SELECT line_id, line, landed_at, string_split(line, chr(9)) AS a FROM headline_lines),
g AS (SELECT *, CAST(try_strptime(substr(a[2], 2, 8), '%Y%m%d') AS DATE) AS d FROM f)
SELECT line_id, line, landed_at,
  CASE WHEN len(a) <> 4 THEN 'fields'
       WHEN length(a[2]) <= 8 THEN 'date_length'
       WHEN length(a[3]) = 0 THEN 'text'
       WHEN d IS NULL THEN 'date'
       ELSE 'ok' END AS reason,
  replace(a[1], '"', '') AS headline_id, d AS date,
  try_strptime(regexp_extract(a[2], '^(?s:.)([0-9]{8} [0-9]{2}:[0-9]{2})(?s:.)\z', 1), '%Y%m%d %H:%M') AS published,
  substr(a[3], 2, greatest(length(a[3]) - 2, 0)) AS text
FROM g
"""

# Reference SQL: valid headlines, the result of ``scan_headlines``.
VALID_HEADLINES_SQL = f"""
SELECT line_id, headline_id, date, text FROM ({PARSED_HEADLINE_LINES_SQL}) WHERE reason = 'ok'
"""

# Reference SQL: valid headlines with a time of day.
TIMED_HEADLINES_SQL = f"""
SELECT line_id, headline_id, published, text FROM ({PARSED_HEADLINE_LINES_SQL}) WHERE reason = 'ok' AND published IS NOT NULL
"""

# Reference SQL: rejected headline lines with the reason.
HEADLINE_REJECTS_SQL = f"""
SELECT line_id, line, reason FROM ({PARSED_HEADLINE_LINES_SQL}) WHERE reason <> 'ok'
"""
