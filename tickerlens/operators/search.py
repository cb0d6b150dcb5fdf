"""Answering many stored search requests over the post archive at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.operators.posts import EARTH_RADIUS_MI, haversine_mi
from tickerlens.operators.ranking import rank_within
from tickerlens.sources.posts import PARSED_POST_LINES_SQL

#: Radius in miles around a place where a request names none.
DEFAULT_RADIUS_MI = 15.0


def _asked(column: str):
    """The text of a criterion, or null where it is blank."""
    return F.when(F.trim(column) != "", F.col(column))


def _areas(requests: DataFrame, places: DataFrame) -> DataFrame:
    """Per request that names a known place, the ``area``: names of all places within its radius."""
    centres = (requests.join(places.select(F.col("geo").alias("near"), F.col("lat").alias("_lat"), F.col("lon").alias("_lon")), "near")
               .select("request_id", "_lat", "_lon", F.coalesce("within_mi", F.lit(DEFAULT_RADIUS_MI)).alias("_radius")))
    distance = haversine_mi(F.col("_lat"), F.col("_lon"), F.col("lat"), F.col("lon"))
    return (centres.join(places, distance <= F.col("_radius"))
            .groupBy("request_id").agg(F.collect_set("geo").alias("area")))


def answer_requests(posts: DataFrame, requests: DataFrame, places: DataFrame, languages: DataFrame) -> DataFrame:
    """The posts that each request finds, ranked: ``request_id, rank, post_id, username, ts, text``.

    A request combines its criteria with AND; those that are null or blank are
    absent. ``username`` and ``lang`` are compared ignoring case, ``since`` is
    inclusive and ``until`` exclusive, every word of ``query`` must occur in the
    text, and the post's place must lie within ``within_mi`` miles of ``near``.
    A place that ``places`` lacks finds nothing. The newest post comes first, or
    with ``top`` the one with most retweets and favorites; ``max_posts`` above 0
    cuts the list. ``posts`` holds each post id once.

    Requests that name an account meet only its posts, by an equi-join. The others
    ask about every post, so each is tested on all. Ranking moves no texts and
    splits long answers over many tasks.
    """
    wanted = (requests.withColumns({"username": F.lower(_asked("username")), "near": _asked("near"), "lang": F.lower(_asked("lang"))})
              .withColumn("terms", F.array_remove(F.split(F.lower(F.coalesce("query", F.lit(""))), " "), "")))
    wanted = (wanted.join(_areas(wanted, places), "request_id", "left")
              .select("request_id", F.col("username").alias("account"), "since", "until", "terms", "near", "area",
                      F.col("lang").alias("asked_lang"), F.coalesce("top", F.lit(False)).alias("top"), "max_posts"))
    labelled = (posts.join(languages.select("line_id", F.lower("lang").alias("post_lang")), "line_id", "left")
                .select("post_id", F.lower("username").alias("author"), "date", "ts", "geo", "post_lang", F.lower("text").alias("lowered"),
                        (F.col("retweets").cast("bigint") + F.col("favorites")).alias("engagement")))
    meets = ((F.col("since").isNull() | (F.col("date") >= F.col("since")))
             & (F.col("until").isNull() | (F.col("date") < F.col("until")))
             & (F.col("asked_lang").isNull() | (F.col("post_lang") == F.col("asked_lang")))
             & (F.col("near").isNull() | F.array_contains("area", F.col("geo")))
             & F.forall("terms", lambda term: F.contains(F.col("lowered"), term)))
    of_account = labelled.join(wanted.where(F.col("account").isNotNull()), (F.col("author") == F.col("account")) & meets)
    of_anyone = labelled.join(wanted.where(F.col("account").isNull()), meets)
    number = F.col("post_id").try_cast("decimal(38,0)")
    found = of_account.unionByName(of_anyone).select(
        "request_id", "max_posts", "post_id",
        F.when(F.col("top"), F.col("engagement")).otherwise(F.unix_micros("ts")).alias("_measure"),
        F.when(F.col("top"), -number).otherwise(number).alias("_number"))
    ranked = rank_within(found, ["request_id"], [F.desc("_measure"), F.desc("_number"), F.asc("post_id")])
    kept = ranked.where(F.col("max_posts").isNull() | (F.col("max_posts") <= 0) | (F.col("rank") <= F.col("max_posts")))
    return kept.join(posts, "post_id").select("request_id", "rank", "post_id", "username", "ts", "text")


# Reference SQL (DuckDB): the ranked answers to every stored request.
SEARCH_ANSWERS_SQL = f"""
WITH d AS (
  SELECT *, TRY_CAST(post_id AS DECIMAL(38, 0)) AS pid, CAST(retweets AS BIGINT) + favorites AS engagement
  FROM ({PARSED_POST_LINES_SQL}) WHERE reason = 'ok'
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY landed_at DESC, line_id DESC) = 1
),
near_places AS (
  SELECT c.geo AS near, p.geo, 2 * {EARTH_RADIUS_MI} * asin(least(1.0, sqrt(
           pow(sin(radians(p.lat - c.lat) / 2), 2)
           + cos(radians(c.lat)) * cos(radians(p.lat)) * pow(sin(radians(p.lon - c.lon) / 2), 2)))) AS mi
  FROM places c, places p
),
m AS (
  SELECT r.request_id, r.max_posts, d.post_id, d.username, d.ts, d.text,
         row_number() OVER (PARTITION BY r.request_id ORDER BY
           CASE WHEN r.top THEN d.engagement ELSE epoch_us(d.ts) END DESC,
           CASE WHEN r.top THEN -d.pid ELSE d.pid END DESC) AS rank
  FROM search_requests r JOIN d ON
    (trim(coalesce(r.username, '')) = '' OR lower(r.username) = lower(d.username))
    AND (r.since IS NULL OR d.date >= r.since) AND (r.until IS NULL OR d.date < r.until)
    AND len(list_filter(string_split(lower(coalesce(r.query, '')), ' '),
                        lambda w: w <> '' AND NOT contains(lower(d.text), w))) = 0
    AND (trim(coalesce(r.near, '')) = '' OR EXISTS (
      SELECT 1 FROM near_places n WHERE n.near = r.near AND n.geo = d.geo AND n.mi <= coalesce(r.within_mi, {DEFAULT_RADIUS_MI})))
    AND (trim(coalesce(r.lang, '')) = '' OR EXISTS (
      SELECT 1 FROM post_languages l WHERE l.line_id = d.line_id AND lower(l.lang) = lower(r.lang)))
)
SELECT request_id, CAST(rank AS INTEGER) AS rank, post_id, username, ts, text FROM m
WHERE max_posts IS NULL OR max_posts <= 0 OR rank <= max_posts
"""
