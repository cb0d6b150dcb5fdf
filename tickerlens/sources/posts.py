"""Collected post files: ``username;date;retweets;favorites;"text";geo;mentions;hashtags;"id";permalink``.

Each raw line is split on every ``;`` with empty fields kept, so a ``;`` inside
the text cuts the text short, as the collector's own reader does. The last
five fields are always read from the right. ``parse_post_lines`` computes a
``reason`` column once (``ok`` for a valid line, else the first failed rule);
``scan_posts`` and ``post_rejects`` are its two halves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlens.functions.text import WHITE_SPACE_RE2, split_once

# Anchored pattern of a well-formed line; group 5 is the text, which may hold
# ';' and '"' because the match is greedy.
REPAIR_PATTERN = (
    r'^([^;]*);([^;]*);([^;]*);([^;]*);"(.*)";([^;]*);([^;]*);([^;]*);"([^";]*)";([^;]*)$'
)

POST_HEADER = "username;date;retweets;favorites;text;geo;mentions;hashtags;id;permalink"

POST_COLUMNS = ["line_id", "username", "ts", "date", "retweets", "favorites", "text",
                "geo", "mentions", "hashtags", "post_id", "permalink"]


def _from_right(fields: Column, k: int) -> Column:
    """Field ``k`` counted from the end (1 is the last)."""
    return F.get(fields, F.size(fields) - k)


def _whole_text(fields: Column) -> Column:
    """The text field of a line, with the ``;`` it holds where the line matches ``REPAIR_PATTERN``.

    The pattern's other fields hold no ``;``, so the text is all that lies between the first
    four and the last five, and only a line of more than ten fields can have a longer text.
    """
    n = F.size(fields)
    text = F.array_join(F.slice(fields, F.lit(5), F.greatest(n - 9, F.lit(0))), ";")
    whole = text.rlike(r'^".*"\z') & _from_right(fields, 2).rlike(r'^"[^"]*"\z')
    return F.when((n > 10) & whole, text).otherwise(F.get(fields, 4))


def _space_list(field: Column) -> Column:
    return F.when(field.isNull() | (field == ""), F.array().cast("array<string>")) \
        .otherwise(F.split(field, " "))


def _strip_quotes(field: Column) -> Column:
    return F.regexp_replace(field, r'^"|"$', "")


def _reason(n_fields: Column, f_date: Column, f_rt: Column, f_fav: Column,
            f_text: Column) -> Column:
    ts = F.col("ts")
    digits = r"^[0-9]+$"
    counts_ok = f_rt.rlike(digits) & f_fav.rlike(digits)
    return (F.when(n_fields < 10, "fields")
            .when(F.length(f_date) != 16, "date_length")
            .when(ts.isNull(), "date")
            .when(~counts_ok | f_rt.try_cast("int").isNull() | f_fav.try_cast("int").isNull(),
                  "counts")
            .when(F.length(f_text) <= 2, "text")
            .otherwise("ok"))


def parse_post_lines(raw: DataFrame, repair: bool = False) -> DataFrame:
    """All post lines with typed fields and a ``reason`` (``ok`` when valid).

    With ``repair=True``, texts holding ``;`` survive in lines that match
    ``REPAIR_PATTERN``, whose groups are the fields; other lines are handled
    exactly as without repair.

    The line is split once in a first projection; Catalyst keeps that
    projection separate because its result is used many times, so the
    validity filter and the typed columns share one split per line.
    """
    extra = [c for c in ("path", "landed_at") if c in raw.columns]
    split = raw.select("line_id", *extra, "line", split_once(F.col("line"), ";"))
    fields = F.col("_f")
    n = F.size(fields)
    f = {i: F.get(fields, i) for i in range(5)}
    right = {k: _from_right(fields, k) for k in range(1, 6)}
    username, f_date, f_rt, f_fav, f_text = f[0], f[1], f[2], f[3], f[4]
    geo, mentions, hashtags, f_id, permalink = right[5], right[4], right[3], right[2], right[1]
    if repair:
        f_text = _whole_text(fields)
    fielded = split.select(
        "line_id", *extra, "line", n.alias("_n"), username.alias("username"),
        f_date.alias("_date"), f_rt.alias("_rt"), f_fav.alias("_fav"), f_text.alias("_text"),
        geo.alias("geo"), mentions.alias("_mentions"), hashtags.alias("_hashtags"),
        f_id.alias("_id"), permalink.alias("permalink"))
    # With an explicit offset, a line means the same instant in a session of any time zone.
    ts = F.try_to_timestamp(F.concat("_date", F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm Z"))
    timed = fielded.withColumn("ts", ts)
    reason = _reason(F.col("_n"), F.col("_date"), F.col("_rt"), F.col("_fav"), F.col("_text"))
    text = F.col("_text").substr(F.lit(2), F.length("_text") - 2)
    return timed.select(
        "line_id", *extra, "line",
        reason.alias("reason"),
        "username", "ts",
        F.when(F.col("ts").isNotNull(), F.try_to_date(F.left("_date", F.lit(10)), "yyyy-MM-dd")).alias("date"),
        F.col("_rt").try_cast("int").alias("retweets"),
        F.col("_fav").try_cast("int").alias("favorites"),
        text.alias("text"),
        "geo",
        _space_list(F.col("_mentions")).alias("mentions"),
        _space_list(F.col("_hashtags")).alias("hashtags"),
        _strip_quotes(F.col("_id")).alias("post_id"),
        "permalink",
    )


def scan_posts(raw: DataFrame, repair: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid posts, one row per valid line (repeated lines and posts stay)."""
    parsed = parse_post_lines(raw, repair=repair)
    return parsed.where(F.col("reason") == "ok").select(*POST_COLUMNS, *keep)


def post_rejects(raw: DataFrame) -> DataFrame:
    """Lines that ``scan_posts`` does not accept, with the first failed rule."""
    parsed = parse_post_lines(raw)
    return parsed.where(F.col("reason") != "ok").select("line_id", "path", "line", "reason")


# Reference SQL (DuckDB) over the raw ``post_lines`` table: every line with
# its typed fields and the first failed rule, in the order of ``_reason``.
PARSED_POST_LINES_SQL = r"""
WITH f AS (
  SELECT line_id, path, line, landed_at, string_split(line, ';') AS a FROM post_lines
), g AS (
  SELECT *, len(a) AS n, a[2] AS f_date, a[3] AS f_rt, a[4] AS f_fav, a[5] AS f_text,
         try_strptime(a[2], '%Y-%m-%d %H:%M') AS ts
  FROM f
)
SELECT line_id, path, line, landed_at,
  CASE WHEN n < 10 THEN 'fields'
       WHEN length(f_date) <> 16 THEN 'date_length'
       WHEN ts IS NULL THEN 'date'
       WHEN NOT (regexp_full_match(f_rt, '[0-9]+') AND regexp_full_match(f_fav, '[0-9]+'))
            OR TRY_CAST(f_rt AS INTEGER) IS NULL OR TRY_CAST(f_fav AS INTEGER) IS NULL THEN 'counts'
       WHEN length(f_text) <= 2 THEN 'text'
       ELSE 'ok' END AS reason,
  a[1] AS username, ts, CAST(ts AS DATE) AS date,
  TRY_CAST(f_rt AS INTEGER) AS retweets, TRY_CAST(f_fav AS INTEGER) AS favorites,
  substr(f_text, 2, length(f_text) - 2) AS text,
  a[n - 4] AS geo,
  CASE WHEN a[n - 3] = '' THEN []::VARCHAR[] ELSE string_split(a[n - 3], ' ') END AS mentions,
  CASE WHEN a[n - 2] = '' THEN []::VARCHAR[] ELSE string_split(a[n - 2], ' ') END AS hashtags,
  regexp_replace(a[n - 1], '^"|"$', '', 'g') AS post_id,
  a[n] AS permalink
FROM g
"""

# Reference SQL: valid posts, the result of ``scan_posts``.
VALID_POSTS_SQL = f"""
SELECT line_id, username, ts, date, retweets, favorites, text, geo, mentions, hashtags,
       post_id, permalink
FROM ({PARSED_POST_LINES_SQL}) WHERE reason = 'ok'
"""

# Reference SQL: rejected post lines with their first failed rule.
POST_REJECTS_SQL = f"""
SELECT line_id, path, line, reason FROM ({PARSED_POST_LINES_SQL}) WHERE reason <> 'ok'
"""

# Reference SQL: the text of each valid post after joining split tags and collapsing white space.
NORMALIZED_POSTS_SQL = f"""
SELECT line_id,
       regexp_replace(replace(replace(text, '# ', '#'), '@ ', '@'), '{WHITE_SPACE_RE2}', ' ', 'g') AS text
FROM ({VALID_POSTS_SQL})
"""

# Reference SQL: mentions and hashtags of each valid post's normalised text, in order.
POST_ENTITIES_SQL = f"""
SELECT line_id, regexp_extract_all(text, '@[\\p{{L}}\\p{{N}}_]*') AS mentions,
       regexp_extract_all(text, '#[\\p{{L}}\\p{{N}}_]*') AS hashtags
FROM ({NORMALIZED_POSTS_SQL})
"""

# Reference SQL: posts parsed with texts holding ';' recovered by the anchored pattern.
REPAIRED_POSTS_SQL = f"""
WITH m AS (
  SELECT line_id, line, regexp_matches(line, '{REPAIR_PATTERN}') AS ok, string_split(line, ';') AS a,
         regexp_extract(line, '{REPAIR_PATTERN}', ['u', 'd', 'r', 'f', 't', 'g', 'm', 'h', 'i', 'p']) AS x
  FROM post_lines
), g AS (
  SELECT line_id,
    CASE WHEN ok THEN 10 ELSE len(a) END AS n,
    CASE WHEN ok THEN x.u ELSE a[1] END AS username,
    CASE WHEN ok THEN x.d ELSE a[2] END AS f_date,
    CASE WHEN ok THEN x.r ELSE a[3] END AS f_rt,
    CASE WHEN ok THEN x.f ELSE a[4] END AS f_fav,
    CASE WHEN ok THEN '"' || x.t || '"' ELSE a[5] END AS f_text,
    CASE WHEN ok THEN x.g ELSE a[len(a) - 4] END AS geo,
    CASE WHEN ok THEN '"' || x.i || '"' ELSE a[len(a) - 1] END AS f_id,
    CASE WHEN ok THEN x.p ELSE a[len(a)] END AS permalink
  FROM m
), t AS (SELECT *, try_strptime(f_date, '%Y-%m-%d %H:%M') AS ts FROM g)
SELECT line_id, username, ts, CAST(ts AS DATE) AS date, TRY_CAST(f_rt AS INTEGER) AS retweets,
       TRY_CAST(f_fav AS INTEGER) AS favorites, substr(f_text, 2, length(f_text) - 2) AS text, geo,
       regexp_replace(f_id, '^"|"$', '', 'g') AS post_id, permalink
FROM t
WHERE n >= 10 AND length(f_date) = 16 AND ts IS NOT NULL
  AND regexp_full_match(f_rt, '[0-9]+') AND regexp_full_match(f_fav, '[0-9]+')
  AND TRY_CAST(f_rt AS INTEGER) IS NOT NULL AND TRY_CAST(f_fav AS INTEGER) IS NOT NULL
  AND length(f_text) > 2
"""
