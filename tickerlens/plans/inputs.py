"""The parsed, validated and scored inputs of one run over a folder of tables.

``Inputs`` names each derived table once, so jobs that need the same
intermediate (for example tagged and scored posts) build it the same way.
Everything is lazy; Spark plans each job as one query.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens import tables
from tickerlens.functions import sentiment as S
from tickerlens.functions.text import normalize_text
from tickerlens.operators import mentions as M
from tickerlens.operators import signals as G
from tickerlens.operators import timeseries as T
from tickerlens.sources.headlines import scan_headlines
from tickerlens.sources.listings import scan_listings, single_listings
from tickerlens.sources.posts import scan_posts
from tickerlens.sources.prices import scan_prices
from tickerlens.sources.watchlist import scan_watchlist


LINE_TABLES = ("post_lines", "headline_lines", "price_lines", "timeline_pages")


class Inputs:
    """Lazy derived tables of the raw tables in ``data_dir``.

    ``raw_tables`` replaces tables of the folder by name, for instance with lines
    read from files. ``dates``, a first and last day, bounds posts, headlines, prices
    and the calendar; without it, prices and calendar have their default range.
    """

    def __init__(self, spark: SparkSession, data_dir: str, raw_tables: dict[str, DataFrame] | None = None,
                 dates: tuple[dt.date, dt.date] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.raw_tables = raw_tables or {}
        self.dates = dates

    @property
    def calendar(self) -> tuple[dt.date, dt.date]:
        """First and last day of the calendar, which runs on to Monday when the last chosen day is at a weekend."""
        if self.dates is None:
            return T.CALENDAR_START, T.CALENDAR_END
        first, last = self.dates
        return first, last + dt.timedelta(days=7 - last.weekday() if last.weekday() > 4 else 0)

    def in_range(self, rows: DataFrame) -> DataFrame:
        """Rows whose ``date`` lies within the chosen dates, all without a choice."""
        return rows.where(F.col("date").between(*self.dates)) if self.dates else rows

    def raw(self, name: str) -> DataFrame:
        """A raw table; the line and page tables are spread over the cores when stored in few splits."""
        df = self.raw_tables[name] if name in self.raw_tables else tables.load(self.spark, self.data_dir, name)
        if name in LINE_TABLES:
            df = tables.spread(df)
        return df

    @cached_property
    def posts(self) -> DataFrame:
        """Valid posts with ``landed_at``."""
        return self.in_range(scan_posts(self.raw("post_lines"), keep=("landed_at",)))

    @cached_property
    def headlines(self) -> DataFrame:
        return self.in_range(scan_headlines(self.raw("headline_lines")))

    @cached_property
    def listings(self) -> DataFrame:
        return scan_listings(self.raw("listing_lines"))

    @cached_property
    def singles(self) -> DataFrame:
        return single_listings(self.listings)

    @cached_property
    def prices(self) -> DataFrame:
        if self.dates:
            return self.in_range(scan_prices(self.raw("price_lines"), None, None))
        return scan_prices(self.raw("price_lines"))

    @cached_property
    def watchlist(self) -> DataFrame:
        return scan_watchlist(self.raw("watch_lines"))

    @cached_property
    def word_sets(self) -> dict[int, list[str]]:
        """The word list by polarity."""
        return S.word_sets(self.raw("lexicon"))

    def score(self, texts: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``sentences``, ``n_sentences`` and ``sentiment`` to rows with a text."""
        scored = texts.withColumn("sentences", S.scored_sentences(F.col(text_col), self.word_sets))
        return (scored.withColumn("n_sentences", F.size("sentences"))
                .withColumn("sentiment", S.weighted_sentiment(F.col("sentences"))))

    @cached_property
    def post_texts(self) -> DataFrame:
        return self.posts.select(F.lit("post").alias("source"), "line_id", "date", "text")

    @cached_property
    def headline_texts(self) -> DataFrame:
        return self.headlines.select(F.lit("headline").alias("source"), "line_id", "date", "text")

    @cached_property
    def texts(self) -> DataFrame:
        return self.post_texts.unionByName(self.headline_texts)

    def tags(self, match: str = "substring") -> DataFrame:
        """``source, line_id, ticker, date`` for every text and ticker it mentions."""
        return M.tag_mentions(self.texts, self.listings, match=match)

    @cached_property
    def keywords(self) -> DataFrame:
        """Keywords of the singly-listed tickers, shared by every tagging step of a run."""
        return M.ticker_keywords(self.listings)

    @cached_property
    def post_tags(self) -> DataFrame:
        """Tagged post lines with author, engagement and sentiment."""
        # Scored before tagging: a text that mentions many tickers is scored once.
        texts = self.scored_posts.select(F.lit("post").alias("source"), "line_id", "date", "text", "username",
                                         "retweets", "favorites", "n_sentences", "sentiment")
        return M.tag_substring(texts, self.keywords).drop("text")

    @cached_property
    def headline_tags(self) -> DataFrame:
        """Tagged headline lines with sentiment."""
        return M.tag_substring(self.score(self.headline_texts).drop("sentences"), self.keywords).drop("text")

    @property
    def business_day_texts(self) -> DataFrame:
        """Tagged posts and headlines on the business day they count for."""
        return G.text_to_business_day(G.tagged_texts(self.post_tags, self.headline_tags), *self.calendar)

    @cached_property
    def scored_posts(self) -> DataFrame:
        return self.score(self.posts)

    @cached_property
    def scored_headlines(self) -> DataFrame:
        return self.score(self.headlines)

    @cached_property
    def aligned(self) -> DataFrame:
        return T.align_to_calendar(self.prices, *self.calendar)

    @cached_property
    def filled(self) -> DataFrame:
        return T.fill_linear(self.aligned)

    @cached_property
    def series(self) -> DataFrame:
        """Filled series with returns: ticker, date, day_index, adj_close, is_filled, ret."""
        return T.with_returns(self.filled)

    @cached_property
    def normalized_posts(self) -> DataFrame:
        return self.posts.withColumn("text", normalize_text(F.col("text")))
