"""Watch lists: account batch files under ``usernames/`` and symbol lists under ``tickers/``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def scan_watchlist(raw: DataFrame) -> DataFrame:
    """One row per non-blank line: kind (``account`` or ``symbol``), list and clean name.

    The name is trimmed of spaces, loses one pair of surrounding double quotes,
    and is trimmed again. Case is kept and duplicates stay.
    """
    kind = (F.when(F.col("path").rlike(r"(^|/)usernames/"), "account")
            .when(F.col("path").rlike(r"(^|/)tickers/"), "symbol"))
    name = F.trim(F.regexp_replace(F.trim(F.col("line")), r'^"(.*)"$', "$1"))
    return (raw.select("line_id", kind.alias("kind"), F.col("path").alias("list"),
                       name.alias("name"))
            .where(F.col("kind").isNotNull() & (F.col("name") != "")))


# Reference SQL (DuckDB): clean watch-list names, the result of ``scan_watchlist``.
WATCHLIST_SQL = r"""
WITH f AS (
  SELECT line_id,
    CASE WHEN regexp_matches(path, '(^|/)usernames/') THEN 'account'
         WHEN regexp_matches(path, '(^|/)tickers/') THEN 'symbol' END AS kind,
    path AS list,
    trim(regexp_replace(trim(line), '^"(.*)"$', '\1')) AS name
  FROM watch_lines
)
SELECT * FROM f WHERE kind IS NOT NULL AND name <> ''
"""
