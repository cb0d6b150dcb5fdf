"""A stored signal table that takes in new posts and headlines without being computed anew.

The store has two tables, both partitioned by month:

- ``tags``: one row per tagged text and ticker, without the text. It is only appended to,
  and tells which texts are in already and how many distinct authors a day has.
- ``signals``: the daily signal table.

Taking in new lines reads and rewrites only the months for which they bring a tagged text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.operators import signals as G
from tickerlens.operators.mentions import TAG_MENTIONS_SQL
from tickerlens.operators.timeseries import business_day_sql
from tickerlens.plans.inputs import Inputs
from tickerlens.plans.jobs import SIGNAL_TABLE_SQL
from tickerlens.session import job_folder

TAGS_SCHEMA = ("source STRING, line_id BIGINT, ticker STRING, date DATE, sentiment DOUBLE, username STRING, "
               "retweets INT, favorites INT, month INT")
SIGNALS_SCHEMA = ("ticker STRING, date DATE, day_index INT, post_count BIGINT, post_sentiment DOUBLE, headline_count BIGINT, "
                  "headline_sentiment DOUBLE, authors BIGINT, retweets BIGINT, favorites BIGINT, adj_close DOUBLE, "
                  "is_filled BOOLEAN, ret DOUBLE, month INT")
TAG_KEY = ["source", "line_id", "ticker"]
REFRESH_COLUMNS = ["ticker", "date", "new_posts", "new_headlines", "post_count", "post_sentiment", "headline_count",
                   "headline_sentiment", "authors", "retweets", "favorites"]


def _month() -> Column:
    return (F.year("date") * 100 + F.month("date")).cast("int").alias("month")


def _write_months(rows: DataFrame, path: str, mode: str) -> None:
    """Write by month, each month's rows in one file or, if large, several; ``overwrite`` replaces only months with rows."""
    (rows.hint("rebalance", "month").write.mode(mode).option("partitionOverwriteMode", "dynamic")
     .partitionBy("month").parquet(path))


class SignalStore:
    """The stored signal table in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    # The schemas are given, as a store may have no rows yet and so no file to tell them.
    @property
    def tags(self) -> DataFrame:
        return self.spark.read.schema(TAGS_SCHEMA).parquet(f"{self.folder}/tags")

    @property
    def signals(self) -> DataFrame:
        return self.spark.read.schema(SIGNALS_SCHEMA).parquet(f"{self.folder}/signals")

    def start(self, inp: Inputs) -> None:
        """Fill a new store from everything that ``inp`` has: texts, listings and prices."""
        _write_months(inp.business_day_texts.select("*", _month()), f"{self.folder}/tags", "overwrite")
        text = G.daily_text_signals(self.tags)
        _write_months(G.signal_table(inp.series, text).select("*", _month()), f"{self.folder}/signals", "overwrite")

    def add(self, inp: Inputs, staging: str) -> DataFrame:
        """Take in the posts and headlines of ``inp``; returns the ``REFRESH_COLUMNS`` of each ticker and day that gains a text.

        Texts that the store has already add nothing, so the same lines may come again, also after
        an attempt that broke off: signals are summed anew from the stored tags of every month
        that ``inp`` touches, whether its tags were new or not. ``staging`` is a new folder for
        what is on its way into the store. Prices stay as they are in the store.
        """
        inp.business_day_texts.select("*", _month()).write.parquet(f"{staging}/incoming")
        incoming = self.spark.read.parquet(f"{staging}/incoming")
        # At most one value per month of the calendar.
        touched = F.col("month").isin([r[0] for r in incoming.select("month").distinct().collect()])
        known = self.tags.where(touched).select(*TAG_KEY)
        incoming.join(known, TAG_KEY, "left_anti").write.parquet(f"{staging}/added")
        added = self.spark.read.parquet(f"{staging}/added")
        _write_months(added, f"{self.folder}/tags", "append")

        stored = self.signals.where(touched)
        text = G.daily_text_signals(self.tags.where(touched))
        G.signal_table(stored.select("ticker", "date", "day_index", "adj_close", "is_filled", "ret"), text) \
            .select("*", _month()).write.parquet(f"{staging}/signals")
        # Written apart first, since a table cannot be overwritten while it is read.
        refreshed = self.spark.read.parquet(f"{staging}/signals")
        _write_months(refreshed, f"{self.folder}/signals", "overwrite")

        is_post = F.col("source") == "post"
        gained = added.groupBy("ticker", "date").agg(F.count_if(is_post).alias("new_posts"), F.count_if(~is_post).alias("new_headlines"))
        return refreshed.join(gained, ["ticker", "date"]).select(*REFRESH_COLUMNS)


def nightly_signal_refresh(spark: SparkSession, data_dir: str, output: str | None = None,
                           cutoff: dt.datetime = dt.datetime(2018, 5, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Store the signals of all lines landed before ``cutoff``, then take in the later ones.

    Returns each ticker and day that gained a text, with the refreshed values. The later lines are
    taken in twice, as after a night's job that was started again; the second time changes nothing.
    """
    out = output or job_folder(spark, "nightly_signal_refresh")
    raw = {name: Inputs(spark, data_dir).raw(name) for name in ("post_lines", "headline_lines")}
    later = F.col("landed_at") >= F.lit(cutoff)
    store = SignalStore(spark, f"{out}/store")
    store.start(Inputs(spark, data_dir, {name: lines.where(~later) for name, lines in raw.items()}))
    landed = Inputs(spark, data_dir, {name: lines.where(later) for name, lines in raw.items()})
    changes = store.add(landed, f"{out}/night-1")
    store.add(landed, f"{out}/night-2")
    return changes


# Reference SQL (DuckDB): days that gain a text landed from the default cutoff on, with the values over all lines.
NIGHTLY_SIGNAL_REFRESH_SQL = f"""
WITH l AS (SELECT 'post' AS source, line_id, landed_at FROM post_lines
           UNION ALL SELECT 'headline', line_id, landed_at FROM headline_lines),
n AS (SELECT t.ticker, {business_day_sql("t.date")} AS date, count(*) FILTER (WHERE t.source = 'post') AS new_posts,
             count(*) FILTER (WHERE t.source = 'headline') AS new_headlines
      FROM ({TAG_MENTIONS_SQL}) t JOIN l ON l.source = t.source AND l.line_id = t.line_id
      WHERE l.landed_at >= TIMESTAMPTZ '2018-05-01 00:00:00+00' GROUP BY 1, 2)
SELECT n.ticker, n.date, new_posts, new_headlines, post_count, post_sentiment, headline_count, headline_sentiment, authors,
       retweets, favorites
FROM n JOIN ({SIGNAL_TABLE_SQL}) s ON s.ticker = n.ticker AND s.date = n.date
"""
