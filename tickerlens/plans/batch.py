"""Batch queries over a folder of raw tables, one function per result.

Each function takes ``(spark, data_dir)`` plus keyword parameters with
defaults and returns a lazy DataFrame with the documented columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlens.functions import sentiment as S
from tickerlens.functions import text as X
from tickerlens.operators import echo, influence
from tickerlens.operators import mentions as M
from tickerlens.operators import outcomes as O
from tickerlens.operators import posts as P
from tickerlens.operators import regression, search
from tickerlens.operators import signals as G
from tickerlens.operators import suggestions
from tickerlens.operators import timeseries as T
from tickerlens.plans.inputs import Inputs
from tickerlens.session import job_folder
from tickerlens.sources import headlines as H
from tickerlens.sources import posts as SP
from tickerlens.sources import prices as PR
from tickerlens.sources import timeline as TL
from tickerlens.operators.mentions import RESOLVED_SQL, TEXTS_SQL
from tickerlens.sources.headlines import PARSED_HEADLINE_LINES_SQL
from tickerlens.sources.listings import LISTING_COLUMNS
from tickerlens.sources.posts import PARSED_POST_LINES_SQL, VALID_POSTS_SQL
from tickerlens.sources.prices import PARSED_PRICE_LINES_SQL

DEFAULT_TICKER = "QI"


# ---------------------------------------------------------------- raw inputs

def scan_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).posts.select(*SP.POST_COLUMNS)


def scan_posts_repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = Inputs(spark, data_dir).raw("post_lines")
    return SP.scan_posts(raw, repair=True).select(
        "line_id", "username", "ts", "date", "retweets", "favorites", "text", "geo",
        "post_id", "permalink")


def post_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return SP.post_rejects(Inputs(spark, data_dir).raw("post_lines"))


def scan_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).headlines


def headline_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.headline_rejects(Inputs(spark, data_dir).raw("headline_lines"))


def scan_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).listings.select(*LISTING_COLUMNS)


def scan_prices(spark: SparkSession, data_dir: str, start: dt.date | None = PR.DEFAULT_START,
                end: dt.date | None = PR.DEFAULT_END) -> DataFrame:
    return PR.scan_prices(Inputs(spark, data_dir).raw("price_lines"), start, end)


def price_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.price_rejects(Inputs(spark, data_dir).raw("price_lines"))


def scan_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).watchlist


def scan_timeline_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.scan_timeline_pages(Inputs(spark, data_dir).raw("timeline_pages"))


def extract_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.extract_posts(scan_timeline_pages(spark, data_dir))


def post_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.post_fields(extract_posts(spark, data_dir))


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good and rejected line counts per source and reason."""
    inp = Inputs(spark, data_dir)
    reasons = (SP.parse_post_lines(inp.raw("post_lines")).select(F.lit("post").alias("source"), "reason")
               .unionByName(H.parse_headline_lines(inp.raw("headline_lines"))
                            .select(F.lit("headline").alias("source"), "reason"))
               .unionByName(PR.parse_price_lines(inp.raw("price_lines"))
                            .select(F.lit("price").alias("source"), "reason")))
    return reasons.groupBy("source", "reason").agg(F.count("*").alias("lines"))


# ---------------------------------------------------------------- text

def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).normalized_posts.select("line_id", "text")


def extract_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = Inputs(spark, data_dir).normalized_posts
    return posts.select("line_id", X.mentions(F.col("text")).alias("mentions"),
                        X.hashtags(F.col("text")).alias("hashtags"))


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = Inputs(spark, data_dir).posts
    return (posts.select("line_id", F.posexplode(X.sentences(F.col("text"))).alias("pos", "sentence"))
            .select("line_id", F.col("pos").cast("int").alias("pos"), "sentence",
                    F.length("sentence").alias("n_chars")))


def score_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = Inputs(spark, data_dir).scored_posts
    return (scored.select("line_id", F.inline("sentences"))
            .select("line_id", "pos", "n_chars", "class"))


def post_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).scored_posts.select("line_id", "date", "n_sentences", "sentiment")


def headline_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).scored_headlines.select("line_id", "date", "sentiment")


def dominant_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = Inputs(spark, data_dir).scored_posts
    return scored.select("line_id", S.dominant_class(F.col("sentences")).alias("dominant_class"))


def sentiment_label(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = Inputs(spark, data_dir).scored_posts
    return scored.select("line_id", "sentiment", S.sentiment_label(F.col("sentiment")).alias("label"))


def text_tone_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = Inputs(spark, data_dir).scored_posts
    return G.text_tone_drift(scored.select("date", S.sentiment_label(F.col("sentiment")).alias("label")))


# ---------------------------------------------------------------- mentions

def build_keywords(spark: SparkSession, data_dir: str,
                   kinds: tuple[str, ...] = ("ticker", "company")) -> DataFrame:
    return M.build_keywords(Inputs(spark, data_dir).listings, kinds)


def keyword_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many posts and headlines each keyword of each ticker tagged, to tune keyword lists."""
    inp = Inputs(spark, data_dir)
    return M.keyword_coverage(inp.texts, inp.keywords)


def tag_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).tags("substring")


def tag_mentions_token(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).tags("token")


def resolve_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    requested = (inp.watchlist.where(F.col("kind") == "symbol")
                 .select(F.col("name").alias("ticker")))
    return M.resolve_tickers(inp.listings, requested)


def mentioning_texts(spark: SparkSession, data_dir: str, ticker: str = DEFAULT_TICKER) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return M.mentioning(inp.texts, inp.listings, ticker).select("source", "line_id", "date", "text")


def preview_mentions(spark: SparkSession, data_dir: str, ticker: str = DEFAULT_TICKER,
                     n: int = 5) -> DataFrame:
    """The first ``n`` mentioning posts and headlines in file order, per source."""
    rows = mentioning_texts(spark, data_dir, ticker)
    w = Window.partitionBy("source").orderBy("line_id")
    return (rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
            .drop("_rn"))


# ---------------------------------------------------------------- prices

def align_to_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).aligned.select("ticker", "date", "day_index", "adj_close")


def fill_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).filled


def return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.return_rates(Inputs(spark, data_dir).filled)


def direction_label(spark: SparkSession, data_dir: str, horizon: int = 1) -> DataFrame:
    return T.direction_label(Inputs(spark, data_dir).filled, horizon)


def series_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.series_count(Inputs(spark, data_dir).aligned)


def price_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of business days without a price, per ticker, and whether filling covers them."""
    return T.price_gaps(Inputs(spark, data_dir).aligned)


def sector_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return G.sector_returns(T.return_rates(inp.filled), inp.singles)


# ---------------------------------------------------------------- daily signals

def _tagged_with_sentiment(inp: Inputs) -> DataFrame:
    return (inp.post_tags.select("source", "line_id", "ticker", "date", "sentiment")
            .unionByName(inp.headline_tags.select("source", "line_id", "ticker", "date", "sentiment")))


def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.daily_sentiment(_tagged_with_sentiment(Inputs(spark, data_dir)))


def daily_attention(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.daily_attention(Inputs(spark, data_dir).post_tags)


def headline_attention(spark: SparkSession, data_dir: str) -> DataFrame:
    """News attention per ticker and day, the headline counterpart of ``daily_attention``."""
    inp = Inputs(spark, data_dir)
    texts = H.scan_headlines(inp.raw("headline_lines"), keep=("url",)).select(
        F.lit("headline").alias("source"), "line_id", "date", "text", "url")
    tagged = inp.score(M.tag_substring(texts, inp.keywords)).drop("sentences", "text")
    return G.headline_attention(tagged.withColumn("host", H.news_host(F.col("url"))))


def coverage_gate(spark: SparkSession, data_dir: str, min_daily: float = 5, min_days: int = 100,
                  min_news: float = 0.5) -> DataFrame:
    daily = daily_sentiment(spark, data_dir)
    return G.coverage_gate(daily, min_daily, min_days, min_news)


def sector_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return G.sector_signals(inp.post_tags, inp.singles)


def signal_frame(inp: Inputs) -> DataFrame:
    """Daily signal table with ``day_index``: prices, returns and text signals per business day."""
    return G.signal_table(inp.series, G.daily_text_signals(inp.business_day_texts))


def daily_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily signal table computed lazily, without the job's side outputs."""
    return signal_frame(Inputs(spark, data_dir)).select(*G.SIGNAL_COLUMNS)


def relation_curves_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.relation_curves(signal_frame(Inputs(spark, data_dir)), "week")


def relation_curves_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.relation_curves(signal_frame(Inputs(spark, data_dir)), "month")


def sentiment_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.sentiment_return_correlation(signal_frame(Inputs(spark, data_dir)))


def lead_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.lead_lag_correlation(signal_frame(Inputs(spark, data_dir)))


def spotlight(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2018, 3, 31),
              days: int = 7, k: int = 10) -> DataFrame:
    return G.spotlight(daily_attention(spark, data_dir), as_of, days, k)


def industry_spotlight(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2018, 3, 31),
                       days: int = 7, k: int = 10) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return G.industry_spotlight(inp.post_tags, inp.singles, as_of, days, k)


def attention_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.attention_spikes(daily_attention(spark, data_dir))


# ---------------------------------------------------------------- post archive

def dedupe_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = Inputs(spark, data_dir).posts.select(
        "post_id", "line_id", "landed_at", "username", "date", "retweets", "favorites", "text")
    return P.dedupe_posts(posts).select(
        "post_id", "line_id", "username", "date", "retweets", "favorites", "text", "copies")


def _deduped_full(inp: Inputs) -> DataFrame:
    return P.dedupe_posts(inp.posts.select("post_id", "line_id", "landed_at", "username", "ts",
                                           "date", "retweets", "favorites", "text"))


def latest_posts(spark: SparkSession, data_dir: str, max_posts: int = 0) -> DataFrame:
    return P.latest_posts(_deduped_full(Inputs(spark, data_dir)), max_posts)


def top_posts(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    return P.top_posts(_deduped_full(Inputs(spark, data_dir)), n)


def search_posts(spark: SparkSession, data_dir: str, username: str | None = None,
                 since: dt.date | None = None, until: dt.date | None = None,
                 query: str | None = None, lang: str | None = None) -> DataFrame:
    posts = Inputs(spark, data_dir).posts
    return P.search_posts(posts, username, since, until, query, lang).select(
        "line_id", "username", "date", "text")


def posts_near(spark: SparkSession, data_dir: str, near: str | None = None,
               within: float = 15.0) -> DataFrame:
    """Posts near a place; without ``near``, the first place by name is the centre."""
    inp = Inputs(spark, data_dir)
    places = inp.raw("places")
    if near is None:
        near = places.agg(F.min("geo")).collect()[0][0]
    return P.posts_near(inp.posts, places, near, within)


def answer_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked answers to every stored search request over the deduplicated posts."""
    inp = Inputs(spark, data_dir)
    posts = P.dedupe_posts(inp.posts.select("post_id", "line_id", "landed_at", "username", "ts", "date",
                                            "retweets", "favorites", "text", "geo"))
    return search.answer_requests(posts, inp.raw("search_requests"), inp.raw("places"), inp.raw("post_languages"))


def posts_by_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return P.posts_by_watchlist(inp.posts, inp.watchlist).select("line_id", "username", "date", "text")


def merge_watchlists(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.merge_watchlists(Inputs(spark, data_dir).watchlist)


def sample_posts(spark: SparkSession, data_dir: str, fraction: float = 0.01) -> DataFrame:
    return P.sample_posts(Inputs(spark, data_dir).posts, fraction).select("line_id", "date", "text")


def account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    deduped = _deduped_full(inp)
    texts = deduped.select(F.lit("post").alias("source"), "line_id", "date", "text", "username")
    tags = M.tag_substring(texts, M.ticker_keywords(inp.listings))
    return P.account_activity(deduped, tags)


def account_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly tone and ticker mix of each account's deduplicated posts."""
    inp = Inputs(spark, data_dir)
    deduped = _deduped_full(inp)
    scored = inp.score(deduped).drop("sentences")
    texts = deduped.select(F.lit("post").alias("source"), "line_id", "date", "text", "username")
    tags = M.tag_substring(texts, M.ticker_keywords(inp.listings))
    return P.account_sentiment(scored, tags)


def account_influence(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Accounts by their share of visits in the network of who mentions whom.

    Writes the network and its intermediate tables below ``output``.
    """
    posts = _deduped_full(Inputs(spark, data_dir)).select("post_id", "username", "text")
    return influence.account_influence(posts, output or job_folder(spark, "account_influence"))


# ---------------------------------------------------------------- texts and later prices

def _deduped_tags(inp: Inputs, *columns: str) -> DataFrame:
    """Deduplicated posts with each ticker they mention."""
    return M.tag_substring(_deduped_full(inp).select("text", *columns), inp.keywords)


def account_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each account's tone about a stock was borne out by the next day's price."""
    inp = Inputs(spark, data_dir)
    tagged = inp.score(_deduped_tags(inp, "username", "date")).drop("sentences", "text")
    return O.account_track_record(tagged, T.next_day_gains(inp.aligned))


def market_word_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sentiment word list learned from the market: words after which mentioned stocks rose or fell."""
    inp = Inputs(spark, data_dir)
    return O.market_word_list(_deduped_tags(inp, "date"), inp.keywords, T.next_day_gains(inp.aligned))


def news_event_study(spark: SparkSession, data_dir: str, before: int = 5, after: int = 10) -> DataFrame:
    """How stocks move around good, bad and neutral news, relative to the market."""
    inp = Inputs(spark, data_dir)
    return O.news_event_study(G.text_to_business_day(inp.headline_tags, *inp.calendar), inp.series, before, after)


def news_echo(spark: SparkSession, data_dir: str, hours: int = 24) -> DataFrame:
    """How many posts take up each headline's stocks, how soon and in what tone.

    Of headlines that share an id, only the first line with a time counts.
    """
    inp = Inputs(spark, data_dir)
    timed = H.scan_headlines(inp.raw("headline_lines"), keep=("published",)).where(F.col("published").isNotNull())
    first = timed.groupBy("headline_id").agg(F.min_by(F.struct("published", "text"), "line_id").alias("h")).select("headline_id", "h.*")
    posts = inp.score(_deduped_full(inp).select("text", "username", "ts")).drop("sentences", "n_sentences")
    return echo.news_echo(M.tag_substring(first, inp.keywords).drop("text"), M.tag_substring(posts, inp.keywords).drop("text"), hours)


def keyword_suggestions(spark: SparkSession, data_dir: str, min_score: float = suggestions.MIN_SCORE) -> DataFrame:
    """Words that point to a stock although its keyword list lacks them."""
    inp = Inputs(spark, data_dir)
    return suggestions.keyword_suggestions(_deduped_full(inp).select("text"), _deduped_tags(inp), min_score)


def sentiment_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether tone and attention foretell a stock's next return beyond the market and its last return."""
    inp = Inputs(spark, data_dir)
    return regression.sentiment_effect(signal_frame(inp), T.next_day_gains(inp.aligned))


# ---------------------------------------------------------------- approximate answers

def approx_daily_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    tags = Inputs(spark, data_dir).post_tags
    return (tags.groupBy("ticker", "date")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("username", 13)).cast("double").alias("authors_approx")))


def approx_sentiment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    tags = Inputs(spark, data_dir).post_tags.where(F.col("sentiment").isNotNull())
    q = F.percentile_approx("sentiment", [0.5, 0.9], 10_000)
    return (tags.groupBy("ticker").agg(F.count("*").alias("n"), q.alias("q"))
            .select("ticker", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def approx_top_mentioned(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Tickers holding at least ``min_share`` of all tags, from exact map-side counts."""
    counts = Inputs(spark, data_dir).tags().groupBy("ticker").agg(F.count("*").alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy())
    return counts.withColumn("share_approx", share).where(F.col("share_approx") >= min_share) \
        .select("ticker", "share_approx")


# Reference SQL (DuckDB): good and rejected line counts per source and reason.
REJECT_SUMMARY_SQL = f"""
SELECT source, reason, count(*) AS lines FROM (
  SELECT 'post' AS source, reason FROM ({PARSED_POST_LINES_SQL})
  UNION ALL SELECT 'headline', reason FROM ({PARSED_HEADLINE_LINES_SQL})
  UNION ALL SELECT 'price', reason FROM ({PARSED_PRICE_LINES_SQL})
) GROUP BY source, reason
"""

# Reference SQL: texts mentioning the default ticker or its company, when it resolves to ok.
MENTIONING_TEXTS_SQL = f"""
WITH target AS (SELECT ticker, company FROM ({RESOLVED_SQL.format(ticker=DEFAULT_TICKER)}) WHERE status = 'ok')
SELECT t.source, t.line_id, t.date, t.text FROM ({TEXTS_SQL}) t, target g
WHERE contains(t.text, g.ticker) OR (g.company <> '' AND contains(t.text, g.company))
"""

# Reference SQL: the first five mentioning texts per source, in line order.
PREVIEW_MENTIONS_SQL = f"""
SELECT source, line_id, date, text FROM (
  SELECT *, row_number() OVER (PARTITION BY source ORDER BY line_id) AS rn FROM ({MENTIONING_TEXTS_SQL})
) WHERE rn <= 5
"""

# Reference SQL: the search with no criteria, which returns every valid post.
SEARCH_POSTS_SQL = f"""
SELECT line_id, username, date, text FROM ({VALID_POSTS_SQL})
"""

# Reference SQL: posts within 15 miles of the first place by name.
POSTS_NEAR_SQL = f"""
WITH c AS (SELECT lat AS clat, lon AS clon FROM places WHERE geo = (SELECT min(geo) FROM places)),
d AS (
  SELECT p.geo, 2 * 3958.8 * asin(least(1.0, sqrt(
           pow(sin(radians(p.lat - c.clat) / 2), 2)
           + cos(radians(c.clat)) * cos(radians(p.lat)) * pow(sin(radians(p.lon - c.clon) / 2), 2))))
         AS distance_mi
  FROM places p, c
)
SELECT v.line_id, v.geo, d.distance_mi FROM ({VALID_POSTS_SQL}) v JOIN d ON d.geo = v.geo
WHERE d.distance_mi <= 15.0
"""
