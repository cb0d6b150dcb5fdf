"""How posts take up news: posts about a headline's stock in the day before and after it.

A headline and a post are never paired. Each post changes the answers for a known range of
minutes, so a ticker's answers are running sums over the minutes at which something changes.
A ticker's timeline has at most a few rows per minute of the archive, however many posts and
headlines a minute has. It is cut into spans, so no task has to hold a whole timeline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.functions.sentiment import POST_SENTIMENT_SQL
from tickerlens.operators.mentions import TAG_MENTIONS_SQL
from tickerlens.operators.posts import DEDUPE_POSTS_SQL
from tickerlens.session import job_folder
from tickerlens.sources.headlines import TIMED_HEADLINES_SQL

# Sentiments are summed as decimals: what enters a running sum leaves it again without a rest.
TONE = "decimal(20,15)"
# A ticker's timeline is worked on in spans of so many times the reach, by different tasks.
SPAN = 30


def _minute(ts: Column) -> Column:
    return F.floor(F.unix_seconds(ts) / 60)


def _first_minute(posts: DataFrame, by: list[str], reach: int) -> DataFrame:
    """Adds ``first``, the minute from which a post is the next one of its group, at most ``reach`` minutes ahead."""
    length = SPAN * reach
    span = F.floor(F.col("minute") / length)
    # A span's last minutes are also shown to the next one, whose first posts they may precede.
    shown = F.when(F.pmod("minute", F.lit(length)) >= length - reach, F.array(span, span + 1)).otherwise(F.array(span))
    earlier = F.lag("minute").over(Window.partitionBy(*by, "span").orderBy("minute"))
    return (posts.withColumn("span", F.explode(shown))
            .withColumn("first", F.greatest(earlier + 1, F.col("minute") - reach + 1)).where(F.col("span") == span).drop("span"))


def _changes(posts: DataFrame, reach: int) -> DataFrame:
    """What posts change, and from which minute ``at`` on, for a headline published then."""
    totals = posts.groupBy("ticker", "minute").agg(F.count("*").alias("posts"), F.count("tone").alias("scored"), F.sum("tone").alias("tone"))
    # From each minute on, a post counts (1) or stops counting (-1) as one before or after the headline.
    steps = F.array(*[F.struct((F.col("minute") + at).alias("at"), F.lit(before).alias("before"), F.lit(after).alias("after"))
                      for at, before, after in ((1 - reach, 0, 1), (1, 1, -1), (1 + reach, -1, 0))])
    counted = totals.select("ticker", "posts", "scored", "tone", F.inline(steps)).select(
        "ticker", "at", *[(F.col(side) * F.col(c)).alias(f"{c}_{side}") for side in ("before", "after") for c in ("posts", "scored", "tone")])
    following = _first_minute(totals.select("ticker", "minute"), ["ticker"], reach).select(
        "ticker", F.col("first").alias("at"), F.col("minute").alias("next_post"))
    # An author's ranges do not overlap, so their number is that of distinct authors.
    named = posts.where(F.col("username").isNotNull()).select("ticker", "username", "minute").distinct()
    ranges = _first_minute(named, ["ticker", "username"], reach)
    authors = ranges.select("ticker", F.inline(F.array(F.struct(F.col("first").alias("at"), F.lit(1).alias("authors_after")),
                                                       F.struct((F.col("minute") + 1).alias("at"), F.lit(-1).alias("authors_after")))))
    return counted.unionByName(following, allowMissingColumns=True).unionByName(authors, allowMissingColumns=True)


def _running(moments: DataFrame, sums: list[str]) -> DataFrame:
    """``sums`` and the last ``next_post`` up to each moment of a ticker: first over whole spans, then within each."""
    folder = job_folder(moments.sparkSession, "news_echo")
    moments.write.mode("overwrite").parquet(folder)
    moments = moments.sparkSession.read.schema(moments.schema).parquet(folder)
    earlier = Window.partitionBy("ticker").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("ticker", "span").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = moments.groupBy("ticker", "span").agg(*[F.sum(c).alias(c) for c in sums], F.max_by("next_post", F.when(F.col("next_post").isNotNull(), F.col("at"))).alias("next_post"))
    before = spans.select("ticker", "span", F.last("next_post", ignorenulls=True).over(earlier).alias("_next_post"),
                          *[F.sum(c).over(earlier).alias(f"_{c}") for c in sums])

    def total(c: str) -> Column:
        return F.coalesce(F.col(f"_{c}"), F.lit(0)) + F.coalesce(F.col(c), F.lit(0))

    within = moments.select("ticker", "span", "at", "asked", F.last("next_post", ignorenulls=True).over(so_far).alias("next_post"),
                            *[F.sum(c).over(so_far).alias(c) for c in sums])
    return within.where("asked").join(before, ["ticker", "span"]).select(
        "ticker", "at", F.coalesce("next_post", "_next_post").alias("next_post"), *[total(c).alias(c) for c in sums])


def news_echo(headline_tags: DataFrame, post_tags: DataFrame, hours: int = 24) -> DataFrame:
    """One row per headline and tagged ticker: posts about the ticker within ``hours`` before and after.

    ``headline_tags``: ``headline_id, ticker, published``; ``post_tags``: ``ticker, ts, username, sentiment``
    per post and tagged ticker. Times are whole minutes. A post in the minute of the headline comes after it.
    Unnamed authors are not counted.
    """
    posts = post_tags.select("ticker", "username", _minute(F.col("ts")).alias("minute"), F.col("sentiment").cast(TONE).alias("tone"))
    news = headline_tags.withColumn("at", _minute(F.col("published")))
    asked = news.select("ticker", "at").distinct().withColumn("asked", F.lit(True))
    sums = [f"{c}_{side}" for side in ("before", "after") for c in ("posts", "scored", "tone")] + ["authors_after"]
    moments = (_changes(posts, 60 * hours).unionByName(asked, allowMissingColumns=True).groupBy("ticker", "at")
               .agg(*[F.sum(c).alias(c) for c in sums], F.max("next_post").alias("next_post"), F.max("asked").alias("asked")))
    state = _running(moments.withColumn("span", F.floor(F.col("at") / (SPAN * 60 * hours))), sums)

    def tone(side: str) -> Column:
        return F.when(F.col(f"scored_{side}") > 0, F.col(f"tone_{side}").cast("double") / F.col(f"scored_{side}"))

    return news.join(state, ["ticker", "at"]).select(
        "headline_id", "ticker", "published", "posts_before", "posts_after", "authors_after",
        F.when(F.col("posts_after") > 0, F.col("next_post") - F.col("at")).alias("minutes_to_first"),
        tone("before").alias("sentiment_before"), tone("after").alias("sentiment_after"))


# Reference SQL (DuckDB): each headline and ticker with its posts of the day before and after, pair by pair.
NEWS_ECHO_SQL = f"""
WITH h AS (SELECT * FROM ({TIMED_HEADLINES_SQL}) QUALIFY row_number() OVER (PARTITION BY headline_id ORDER BY line_id) = 1),
t AS ({TAG_MENTIONS_SQL}),
n AS (SELECT DISTINCT h.headline_id, t.ticker, h.published FROM h JOIN t ON t.source = 'headline' AND t.line_id = h.line_id),
p AS (SELECT t.ticker, d.ts, d.username, s.sentiment, d.line_id
      FROM ({DEDUPE_POSTS_SQL}) d JOIN t ON t.source = 'post' AND t.line_id = d.line_id
      LEFT JOIN ({POST_SENTIMENT_SQL}) s ON s.line_id = d.line_id)
SELECT n.headline_id, n.ticker, n.published,
       count(p.line_id) FILTER (WHERE ts < published) AS posts_before, count(p.line_id) FILTER (WHERE ts >= published) AS posts_after,
       count(DISTINCT username) FILTER (WHERE ts >= published) AS authors_after,
       date_diff('minute', published, min(ts) FILTER (WHERE ts >= published)) AS minutes_to_first,
       avg(sentiment) FILTER (WHERE ts < published) AS sentiment_before, avg(sentiment) FILTER (WHERE ts >= published) AS sentiment_after
FROM n LEFT JOIN p ON p.ticker = n.ticker AND p.ts >= n.published - INTERVAL 24 HOUR AND p.ts < n.published + INTERVAL 24 HOUR
GROUP BY 1, 2, 3
"""
