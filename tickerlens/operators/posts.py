"""Post archive operators: deduplication, ranking, search, places, watch lists, samples."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.operators.ranking import rank_within
from tickerlens.functions.sentiment import POST_SENTIMENT_SQL
from tickerlens.operators.mentions import KEYWORDS_SQL
from tickerlens.sources.posts import PARSED_POST_LINES_SQL
from tickerlens.sources.watchlist import WATCHLIST_SQL

EARTH_RADIUS_MI = 3958.8


def _numeric_id(c: str = "post_id"):
    return F.col(c).try_cast("decimal(38,0)")


def dedupe_posts(posts: DataFrame) -> DataFrame:
    """One row per post id: the copy with the latest ``landed_at``, ties by larger ``line_id``.

    A grouped ``max_by`` is combined map-side, so a post id landing many
    times is reduced before the shuffle.
    """
    fields = [c for c in posts.columns if c != "post_id"]
    best = F.max_by(F.struct(*fields), F.struct("landed_at", "line_id"))
    return (posts.groupBy("post_id").agg(best.alias("r"), F.count("*").alias("copies"))
            .select("post_id", *[F.col(f"r.{c}").alias(c) for c in fields], "copies"))


def latest_posts(deduped: DataFrame, max_posts: int = 0) -> DataFrame:
    """Per username, the ``max_posts`` newest posts (0 means all); ties by larger numeric id."""
    order = [F.col("ts").desc(), _numeric_id().desc()]
    base = deduped.select("username", "post_id", "ts")
    if max_posts > 0:
        w = Window.partitionBy("username").orderBy(*order)
        return (base.withColumn("rank", F.row_number().over(w).cast("int"))
                .where(F.col("rank") <= max_posts)
                .select("username", "rank", "post_id", "ts"))
    ranked = rank_within(base.withColumn("_pid", _numeric_id()), ["username"],
                         [F.col("ts").desc(), F.col("_pid").desc()])
    return ranked.select("username", "rank", "post_id", "ts")


def top_posts(deduped: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` posts with most retweets plus favorites; ties by smaller numeric id."""
    eng = (F.col("retweets").cast("bigint") + F.col("favorites").cast("bigint"))
    order = [F.col("engagement").desc(), F.col("_pid").asc()]
    top = (deduped.select("post_id", "username", eng.alias("engagement"),
                          _numeric_id().alias("_pid"))
           .orderBy(*order).limit(n))
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "post_id", "username", "engagement")


def search_posts(posts: DataFrame, username: str | None = None, since: dt.date | None = None,
                 until: dt.date | None = None, query: str | None = None,
                 lang: str | None = None) -> DataFrame:
    """AND of the given criteria; posts carry no language, so ``lang`` selects nothing out."""
    cond = F.lit(True)
    if username:
        cond = cond & (F.lower("username") == username.lower())
    if since:
        cond = cond & (F.col("date") >= F.lit(since))
    if until:
        cond = cond & (F.col("date") < F.lit(until))
    for term in (query or "").split(" "):
        if term:
            cond = cond & (F.instr(F.lower("text"), term.lower()) > 0)
    return posts.where(cond)


def haversine_mi(lat1, lon1, lat2, lon2):
    """Great-circle distance in miles between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = F.radians(lat2 - lat1), F.radians(lon2 - lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_MI) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def posts_near(posts: DataFrame, places: DataFrame, near: str, within: float = 15.0) -> DataFrame:
    """Posts whose exact place name lies within ``within`` miles of the place ``near``.

    The centre is looked up once; the distance of every named place to it is
    computed on the places table, which is then equi-joined to the posts on
    the place name, so no post is paired with more than its own place.
    """
    centre = (places.where(F.col("geo") == near).select("lat", "lon").limit(2).collect())
    if len(centre) != 1:
        raise ValueError(f"place {near!r} is not listed exactly once")
    lat, lon = float(centre[0]["lat"]), float(centre[0]["lon"])
    close = (places.select("geo", haversine_mi(F.lit(lat), F.lit(lon), F.col("lat"), F.col("lon"))
                           .alias("distance_mi"))
             .where(F.col("distance_mi") <= within))
    return posts.join(close, "geo").select("line_id", "geo", "distance_mi")


def watched_accounts(watchlist: DataFrame) -> DataFrame:
    """Lower-cased account names of the watch lists, with the lists holding them."""
    return (watchlist.where(F.col("kind") == "account")
            .select(F.lower("name").alias("account"), "list"))


def posts_by_watchlist(posts: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Posts whose author is on a watch list, ignoring case; each post once."""
    accounts = watched_accounts(watchlist).select("account").distinct()
    return posts.join(accounts, F.lower(posts.username) == accounts.account, "left_semi")


def merge_watchlists(watchlist: DataFrame) -> DataFrame:
    """Distinct lower-cased accounts and the number of distinct lists holding each."""
    return (watched_accounts(watchlist).groupBy("account")
            .agg(F.count_distinct("list").alias("lists")))


def hash_fraction(key: str, seed: str):
    """A uniform value in [0, 1) from a fixed hash of ``key`` and ``seed``."""
    return F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1_000_000)) / F.lit(1_000_000.0)


def sample_posts(posts: DataFrame, fraction: float = 0.01, seed: str = "sample") -> DataFrame:
    """Each line kept independently when its hash value falls below ``fraction``."""
    return posts.where(hash_fraction("line_id", seed) < fraction)


def account_sentiment(scored: DataFrame, tags: DataFrame) -> DataFrame:
    """Per username and month: posts, their mean sentiment, and distinct tickers tagged.

    ``scored``: deduplicated posts with ``sentiment``; ``tags``: their tags
    with ``username`` and ``date``. Both sides are aggregated map-side
    before they are joined on the small (username, month) key.
    """
    month = F.trunc(F.col("date"), "month").alias("month_start")
    base = (scored.groupBy("username", month)
            .agg(F.count("*").alias("posts"), F.avg("sentiment").alias("mean_sentiment")))
    tickers = (tags.groupBy("username", month)
               .agg(F.count_distinct("ticker").alias("tickers")))
    return (base.join(tickers, ["username", "month_start"], "left")
            .withColumn("tickers", F.coalesce("tickers", F.lit(0).cast("bigint"))))


def account_activity(deduped: DataFrame, tags: DataFrame) -> DataFrame:
    """Per username and year: posts, active days, engagement and distinct tickers tagged."""
    year = F.year("date").cast("int")
    base = (deduped.groupBy("username", year.alias("year"))
            .agg(F.count("*").alias("posts"), F.count_distinct("date").alias("active_days"),
                 F.sum("retweets").cast("bigint").alias("retweets"),
                 F.sum("favorites").cast("bigint").alias("favorites")))
    tickers = (tags.groupBy("username", year.alias("year"))
               .agg(F.count_distinct("ticker").alias("tickers")))
    return (base.join(tickers, ["username", "year"], "left")
            .withColumn("tickers", F.coalesce("tickers", F.lit(0).cast("bigint"))))


# Reference SQL (DuckDB): the latest landed copy of each post id and its copy count.
DEDUPE_POSTS_SQL = f"""
WITH v AS (SELECT * FROM ({PARSED_POST_LINES_SQL}) WHERE reason = 'ok'),
r AS (
  SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY landed_at DESC, line_id DESC) AS rn,
         count(*) OVER (PARTITION BY post_id) AS copies
  FROM v
)
SELECT post_id, line_id, username, ts, date, retweets, favorites, text, copies FROM r WHERE rn = 1
"""

# Reference SQL: the 100 most engaged deduplicated posts, ties by smaller numeric id.
TOP_POSTS_SQL = f"""
WITH d AS (SELECT post_id, username, CAST(retweets AS BIGINT) + favorites AS engagement,
                  TRY_CAST(post_id AS DECIMAL(38, 0)) AS pid FROM ({DEDUPE_POSTS_SQL}))
SELECT CAST(row_number() OVER (ORDER BY engagement DESC, pid ASC) AS INTEGER) AS rank,
       post_id, username, engagement
FROM d ORDER BY engagement DESC, pid ASC LIMIT 100
"""

# Reference SQL: distinct lower-cased accounts and the number of lists holding each.
MERGE_WATCHLISTS_SQL = f"""
SELECT lower(name) AS account, count(DISTINCT list) AS lists
FROM ({WATCHLIST_SQL}) WHERE kind = 'account' GROUP BY lower(name)
"""

# Reference SQL: valid posts whose author is on a watch list, ignoring case.
POSTS_BY_WATCHLIST_SQL = f"""
SELECT line_id, username, date, text FROM ({PARSED_POST_LINES_SQL})
WHERE reason = 'ok' AND lower(username) IN
  (SELECT lower(name) FROM ({WATCHLIST_SQL}) WHERE kind = 'account')
"""

# Reference SQL: every deduplicated post ranked per account, newest first, ties by larger id.
LATEST_POSTS_SQL = f"""
SELECT username,
  CAST(row_number() OVER (PARTITION BY username ORDER BY ts DESC, TRY_CAST(post_id AS DECIMAL(38, 0)) DESC)
       AS INTEGER) AS rank,
  post_id, ts
FROM ({DEDUPE_POSTS_SQL})
"""

# Reference SQL: per account and year, activity of deduplicated posts and tickers they tag.
ACCOUNT_ACTIVITY_SQL = f"""
WITH d AS ({DEDUPE_POSTS_SQL}),
k AS (SELECT ticker, keywords FROM ({KEYWORDS_SQL}) WHERE listings = 1),
t AS (SELECT d.username, year(d.date) AS year, k.ticker FROM d JOIN k
      ON len(list_filter(k.keywords, lambda x: contains(d.text, x))) > 0),
base AS (SELECT username, CAST(year(date) AS INTEGER) AS year, count(*) AS posts,
                count(DISTINCT date) AS active_days, CAST(sum(retweets) AS BIGINT) AS retweets,
                CAST(sum(favorites) AS BIGINT) AS favorites FROM d GROUP BY 1, 2),
tk AS (SELECT username, CAST(year AS INTEGER) AS year, count(DISTINCT ticker) AS tickers FROM t GROUP BY 1, 2)
SELECT b.*, coalesce(tk.tickers, 0) AS tickers FROM base b
LEFT JOIN tk ON tk.username = b.username AND tk.year = b.year
"""

# Reference SQL: per account and month, deduplicated posts, mean sentiment and tickers tagged.
ACCOUNT_SENTIMENT_SQL = f"""
WITH d AS ({DEDUPE_POSTS_SQL}),
s AS ({POST_SENTIMENT_SQL}),
k AS (SELECT ticker, keywords FROM ({KEYWORDS_SQL}) WHERE listings = 1),
t AS (SELECT d.username, CAST(date_trunc('month', d.date) AS DATE) AS month_start, k.ticker FROM d JOIN k
      ON len(list_filter(k.keywords, lambda x: contains(d.text, x))) > 0),
base AS (SELECT d.username, CAST(date_trunc('month', d.date) AS DATE) AS month_start, count(*) AS posts,
                avg(s.sentiment) AS mean_sentiment
         FROM d JOIN s ON s.line_id = d.line_id GROUP BY 1, 2),
tk AS (SELECT username, month_start, count(DISTINCT ticker) AS tickers FROM t GROUP BY 1, 2)
SELECT b.*, coalesce(tk.tickers, 0) AS tickers FROM base b
LEFT JOIN tk ON tk.username = b.username AND tk.month_start = b.month_start
"""
