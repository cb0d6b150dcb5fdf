"""End-to-end jobs with side outputs: quarantines, archives, stores and reports.

Each job writes below a fresh folder of the session's checkpoint root (see
``tickerlens.session.job_folder``) unless an output folder is passed, and
returns its main result read back from what it wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.functions.text import hashtags, mentions, normalize_text
from tickerlens.operators import mentions as M
from tickerlens.operators import posts as P
from tickerlens.operators import signals as G
from tickerlens.functions.sentiment import HEADLINE_SENTIMENT_SQL, POST_SENTIMENT_SQL
from tickerlens.operators.mentions import RESOLVED_SQL
from tickerlens.operators.posts import DEDUPE_POSTS_SQL
from tickerlens.operators.signals import DAILY_SIGNALS_SQL
from tickerlens.plans.batch import signal_frame
from tickerlens.sources.files import read_folder
from tickerlens.sources.headlines import VALID_HEADLINES_SQL
from tickerlens.sources.listings import LISTINGS_SQL
from tickerlens.sources.posts import VALID_POSTS_SQL
from tickerlens.sources.prices import VALID_PRICES_SQL
from tickerlens.plans.inputs import Inputs
from tickerlens.session import job_folder
from tickerlens.sources import headlines as H
from tickerlens.sources import posts as SP
from tickerlens.sources import prices as PR
from tickerlens.sources import sinks
from tickerlens.sources import timeline as TL


def _stage(parsed: DataFrame, path: str) -> None:
    """Write every parsed line once, partitioned by ``reason``; valid rows live under ``reason=ok``."""
    (parsed.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("reason").parquet(path))


class StagedInputs(Inputs):
    """Inputs whose post, headline and price lines were parsed once and written with their reason.

    Valid rows and the quarantine of rejected rows are then two partition-pruned
    reads of the same staged table instead of two parses of the raw lines.
    """

    def __init__(self, spark: SparkSession, data_dir: str, folder: str,
                 raw_tables: dict[str, DataFrame] | None = None, dates: tuple[dt.date, dt.date] | None = None):
        super().__init__(spark, data_dir, raw_tables, dates)
        self.folder = folder
        _stage(SP.parse_post_lines(self.raw("post_lines")), f"{folder}/posts")
        _stage(H.parse_headline_lines(self.raw("headline_lines")), f"{folder}/headlines")
        _stage(PR.parse_price_lines(self.raw("price_lines")), f"{folder}/prices")

    def staged(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def quarantine(self, name: str) -> DataFrame:
        return self.staged(name).where(F.col("reason") != "ok")

    @property
    def posts(self) -> DataFrame:
        return self.in_range(self.staged("posts").where(F.col("reason") == "ok").select(*SP.POST_COLUMNS, "landed_at"))

    @property
    def headlines(self) -> DataFrame:
        return self.in_range(self.staged("headlines").where(F.col("reason") == "ok").select(*H.HEADLINE_COLUMNS))

    @property
    def prices(self) -> DataFrame:
        staged = self.staged("prices").where(F.col("reason") == "ok")
        if self.dates is None:
            staged = staged.where((F.col("date") >= F.lit(PR.DEFAULT_START)) & (F.col("date") < F.lit(PR.DEFAULT_END)))
        return self.in_range(staged).select(*PR.PRICE_COLUMNS)

    def observed_dates(self) -> tuple[dt.date | None, dt.date | None]:
        """First and last date of any valid post, headline or price row."""
        valid = [self.staged(name).where(F.col("reason") == "ok").select("date") for name in ("posts", "headlines", "prices")]
        return tuple(valid[0].union(valid[1]).union(valid[2]).agg(F.min("date"), F.max("date")).first())


def daily_signal_table(spark: SparkSession, data_dir: str, output: str | None = None,
                       dates: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Raw posts, headlines, listings and prices to one row per ticker and business day.

    Side outputs below ``output``: ``staged/`` (every line parsed once, by
    reason, which is also the quarantine of rejected lines), ``signals/`` (the
    result, partitioned by year with only produced years replaced) and
    ``series_count/`` (series, observed and missing points). ``dates``, a first
    and last day, replaces the default range of prices and calendar.
    """
    out = output or job_folder(spark, "daily_signal_table")
    return _write_signals(StagedInputs(spark, data_dir, f"{out}/staged", dates=dates), out)


def analyse_folder(spark: SparkSession, folder: str, lexicon: DataFrame, output: str | None = None,
                   start: dt.date | None = None, end: dt.date | None = None,
                   headline_file: str = "headlines.csv") -> DataFrame:
    """The daily signal table of a folder of collected files, for any range of days.

    The files are laid out as ``read_folder`` says; ``lexicon`` is the word list.
    ``start`` and ``end`` are inclusive and default to the first and last date of any
    valid post, headline or price row; what lies outside is ignored. Writes the same
    side outputs as ``daily_signal_table``. A folder without any valid row gives no rows.
    """
    out = output or job_folder(spark, "analyse_folder")
    inp = StagedInputs(spark, folder, f"{out}/staged", read_folder(spark, folder, headline_file) | {"lexicon": lexicon})
    first, last = inp.observed_dates()
    today = dt.date.today()
    inp.dates = (start or first or end or today, end or last or start or today)
    return _write_signals(inp, out)


def _write_signals(inp: StagedInputs, out: str) -> DataFrame:
    spark = inp.spark
    table = signal_frame(inp).select(*G.SIGNAL_COLUMNS)
    sinks.write_results(table, f"{out}/signals")
    written = spark.read.parquet(f"{out}/signals")
    series_count_of(written).write.mode("overwrite").parquet(f"{out}/series_count")
    return written.select(*G.SIGNAL_COLUMNS)


def series_count_of(signals: DataFrame) -> DataFrame:
    """Series, points, observed and missing points, read off a written signal table.

    A day was observed exactly when it has a price that was not filled, so
    the counts equal those of the aligned series without recomputing them.
    """
    observed = F.col("adj_close").isNotNull() & ~F.col("is_filled")
    return signals.agg(F.count_distinct("ticker").alias("series"), F.count("*").alias("points"),
                       F.count_if(observed).alias("observed"), F.count_if(~observed).alias("missing"))


class TickerNotResolved(ValueError):
    """The requested ticker is unknown or listed more than once."""


def ticker_report(spark: SparkSession, data_dir: str, ticker: str = "QI",
                  output: str | None = None) -> DataFrame:
    """One ticker's run: resolve it, score its posts and headlines, compute its return series.

    Fails with ``TickerNotResolved`` when the ticker is not listed exactly
    once. Writes ``texts/`` (the result) and ``returns/`` (the ticker's filled
    series and returns) below ``output``.
    """
    inp = Inputs(spark, data_dir)
    wanted = spark.createDataFrame([(ticker.strip(),)], "ticker string")
    status = M.resolve_tickers(inp.listings, wanted).collect()[0]
    if status["status"] != "ok":
        raise TickerNotResolved(f"{ticker.strip()}: {status['status']}")
    out = output or job_folder(spark, "ticker_report")
    series = inp.series.where(F.col("ticker") == status["ticker"])
    series.write.mode("overwrite").parquet(f"{out}/returns")
    posts = inp.posts.select(F.lit("post").alias("source"), "line_id", "date", "retweets",
                             "favorites", "text")
    heads = inp.headlines.select(F.lit("headline").alias("source"), "line_id", "date",
                                 F.lit(None).cast("int").alias("retweets"),
                                 F.lit(None).cast("int").alias("favorites"), "text")
    hits = M.mentioning(posts.unionByName(heads), inp.listings, status["ticker"])
    report = inp.score(hits).select("source", "line_id", "date", "retweets", "favorites",
                                    "sentiment", "text")
    report.write.mode("overwrite").parquet(f"{out}/texts")
    return spark.read.parquet(f"{out}/texts")


TIMELINE_COLUMNS = ["post_id", "username", "author_id", "ts", "date", "retweets", "favorites",
                    "text", "geo", "mentions", "hashtags", "urls", "permalink"]


def timeline_posts(pages: DataFrame) -> DataFrame:
    """Every non-withheld post of the pages, with typed and cleaned fields and its page.

    One pass over the pages with projections only (no join), so the same plan
    also serves a stream of pages.
    """
    extracted = TL.extract_posts(pages, carry=("account", "fetched_at"))
    typed = TL.typed_fields()
    return extracted.select(
        "page_id", "account", "fetched_at", "post_id", "username", "author_id",
        typed["ts"].alias("ts"), typed["date"].alias("date"),
        typed["retweets"].alias("retweets"), typed["favorites"].alias("favorites"),
        normalize_text(F.col("text")).alias("text"), "geo", "urls",
        typed["permalink"].alias("permalink"))


def latest_copy(posts: DataFrame) -> DataFrame:
    """One row per post id: the copy from the latest fetch, ties by larger page id."""
    fields = [c for c in posts.columns if c != "post_id"]
    best = F.max_by(F.struct(*fields), F.struct("fetched_at", "page_id"))
    return posts.groupBy("post_id").agg(best.alias("r")).select(
        "post_id", *[F.col(f"r.{c}").alias(c) for c in fields])


def archive_columns(posts: DataFrame) -> DataFrame:
    return posts.withColumn("mentions", mentions(F.col("text"))) \
        .withColumn("hashtags", hashtags(F.col("text")))


def timeline_archive(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Stored timeline pages to a post archive with one row per post id.

    Writes ``parsed_posts/``, ``archive/`` partitioned by the account searched and
    ``empty_pages/`` listing stored pages (blank ones included) that yield no
    post.
    """
    out = output or job_folder(spark, "timeline_archive")
    raw = Inputs(spark, data_dir).raw("timeline_pages")
    pages = TL.scan_timeline_pages(raw)
    # The HTML is parsed once, for the archive and for the list of pages without posts.
    timeline_posts(pages).write.mode("overwrite").parquet(f"{out}/parsed_posts")
    posts = spark.read.parquet(f"{out}/parsed_posts")
    archive = archive_columns(latest_copy(posts))
    archive.select(*TIMELINE_COLUMNS, "account").hint("rebalance", "account").write.mode("overwrite") \
        .partitionBy("account").parquet(f"{out}/archive")
    yielded = posts.select("page_id").distinct()
    (raw.join(yielded, "page_id", "left_anti").select("page_id", "account", "fetched_at")
     .write.mode("overwrite").parquet(f"{out}/empty_pages"))
    return spark.read.parquet(f"{out}/archive").select(*TIMELINE_COLUMNS)


def price_archive(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Store non-empty price histories by exchange and ticker; report saved and failed listings.

    Writes ``prices/`` (valid rows under ``exchange=/ticker=`` folders),
    ``saved/`` and ``failed/`` (the listed tickers of each status).
    """
    out = output or job_folder(spark, "price_archive")
    inp = Inputs(spark, data_dir)
    prices = inp.prices
    sinks.write_prices(prices, f"{out}/prices")
    stats = (prices.groupBy("ticker")
             .agg(F.count("*").alias("rows"), F.min("date").alias("first_date"),
                  F.max("date").alias("last_date")))
    listed = inp.listings.select("exchange", "ticker").distinct()
    report = (listed.join(stats, "ticker", "left")
              .select("exchange", "ticker",
                      F.when(F.col("rows").isNotNull(), "saved").otherwise("failed").alias("status"),
                      F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows"),
                      "first_date", "last_date"))
    report.write.mode("overwrite").partitionBy("status").parquet(f"{out}/report")
    saved = spark.read.parquet(f"{out}/report").where(F.col("status") == "saved")
    failed = spark.read.parquet(f"{out}/report").where(F.col("status") == "failed")
    saved.select("exchange", "ticker").write.mode("overwrite").parquet(f"{out}/saved")
    failed.select("exchange", "ticker").write.mode("overwrite").parquet(f"{out}/failed")
    return spark.read.parquet(f"{out}/report").select(
        "exchange", "ticker", "status", "rows", "first_date", "last_date")


EXPORT_COLUMNS = ["username", "ts", "retweets", "favorites", "text", "geo", "post_id", "permalink"]


def read_exported_posts(spark: SparkSession, path: str) -> DataFrame:
    """Read posts written by ``write_posts`` back with the post rules (headers drop out)."""
    lines = spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line"))
    return SP.scan_posts(lines)


def post_export(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write valid posts in the collector's format, one folder per account, and read them back."""
    out = output or job_folder(spark, "post_export")
    posts = Inputs(spark, data_dir).posts
    sinks.write_posts(posts, f"{out}/posts")
    return read_exported_posts(spark, f"{out}/posts").select(*EXPORT_COLUMNS)


# ---------------------------------------------------------------- keyed merges

ARCHIVE_BUCKETS = 64


def _bucketed(df: DataFrame, key: str, buckets: int) -> DataFrame:
    return df.withColumn("bucket", F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int"))


def merge_posts(spark: SparkSession, archive: str, batch: DataFrame, staging: str,
                buckets: int = ARCHIVE_BUCKETS) -> None:
    """Merge valid post rows into the archive keyed by post id, rewriting only touched buckets.

    Per post id the row with the later ``landed_at`` (ties by larger
    ``line_id``) wins, so merging the same batch again changes nothing. The
    merged buckets are first written to ``staging`` and then replace their
    archive partitions, since a table cannot be overwritten while it is read.
    """
    incoming = _bucketed(batch, "post_id", buckets)
    touched = incoming.select("bucket").distinct()
    current = spark.read.parquet(archive).join(touched, "bucket", "left_semi")
    merged = P.dedupe_posts(current.drop("copies").unionByName(incoming).drop("bucket"))
    _bucketed(merged.drop("copies"), "post_id", buckets).write.mode("overwrite") \
        .partitionBy("bucket").parquet(staging)
    spark.read.parquet(staging).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(archive)


ARCHIVE_FIELDS = ["post_id", "line_id", "landed_at", "retweets", "favorites", "text"]


def upsert_post_archive(spark: SparkSession, data_dir: str, cutoff: dt.datetime | None = None,
                        output: str | None = None) -> DataFrame:
    """Build an archive from lines landed before ``cutoff`` (default median), then merge the rest twice."""
    out = output or job_folder(spark, "upsert_post_archive")
    posts = Inputs(spark, data_dir).posts.select(*ARCHIVE_FIELDS)
    if cutoff is None:
        cutoff = (Inputs(spark, data_dir).raw("post_lines")
                  .agg(F.percentile_approx("landed_at", 0.5, 100_000)).collect()[0][0])
    early = posts.where(F.col("landed_at") < F.lit(cutoff))
    later = posts.where(F.col("landed_at") >= F.lit(cutoff))
    initial = P.dedupe_posts(early).drop("copies")
    _bucketed(initial, "post_id", ARCHIVE_BUCKETS).write.mode("overwrite") \
        .partitionBy("bucket").parquet(f"{out}/archive")
    merge_posts(spark, f"{out}/archive", later, f"{out}/staging-1")
    merge_posts(spark, f"{out}/archive", later, f"{out}/staging-2")
    return spark.read.parquet(f"{out}/archive").select(
        "post_id", "line_id", "retweets", "favorites", "text")


STORE_FIELDS = ["exchange", "ticker", "date", "adj_close", "volume", "line_id"]


def latest_price_rows(rows: DataFrame, key: tuple[str, ...] = ("ticker", "date")) -> DataFrame:
    """One row per ``key``: the one with the largest line id."""
    rest = [c for c in STORE_FIELDS if c not in key]
    best = F.max_by(F.struct(*rest), F.col("line_id"))
    return rows.groupBy(*key).agg(best.alias("r")).select(*key, *[F.col(f"r.{c}").alias(c) for c in rest])


def merge_prices(spark: SparkSession, store: str, batch: DataFrame, staging: str) -> None:
    """Merge price rows into the store, rewriting only the (exchange, ticker) folders that they change.

    Each folder keeps its own history with one row per date (the largest line
    id wins), so a merge never leaves stale rows in a folder it did not
    rewrite; ``read_price_store`` resolves a ticker filed under two exchanges.
    """
    folder = ["exchange", "ticker"]
    stored = spark.read.parquet(store).select(*STORE_FIELDS)
    kept = stored.select(*folder, "date", F.col("line_id").alias("_kept"))
    same_day = [F.col(f"b.{c}") == F.col(f"k.{c}") for c in (*folder, "date")]
    news = batch.alias("b").join(kept.alias("k"), [*same_day, F.col("b.line_id") <= F.col("k._kept")], "left_anti")
    changed = news.select(*folder).distinct().persist()
    if changed.count():
        both = stored.unionByName(batch.select(*STORE_FIELDS)).join(changed, folder, "left_semi")
        merged = latest_price_rows(both, (*folder, "date")).select(*STORE_FIELDS)
        # A table cannot be overwritten while it is read.
        merged.write.mode("overwrite").parquet(staging)
        sinks.write_prices(spark.read.parquet(staging), store)
    changed.unpersist()


def read_price_store(spark: SparkSession, store: str) -> DataFrame:
    """One row per ticker and date from the store: the largest line id over its folders."""
    return latest_price_rows(spark.read.parquet(store).select(*STORE_FIELDS))


def upsert_price_history(spark: SparkSession, data_dir: str, cutoff: dt.date = dt.date(2016, 1, 1),
                         output: str | None = None) -> DataFrame:
    """Start a store with rows dated before ``cutoff``, then merge every row, twice.

    Writes ``rows/`` (the valid price rows, parsed once) and ``store/``.
    """
    out = output or job_folder(spark, "upsert_price_history")
    Inputs(spark, data_dir).prices.select(*STORE_FIELDS).write.mode("overwrite").parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    initial = latest_price_rows(rows.where(F.col("date") < F.lit(cutoff)), ("exchange", "ticker", "date"))
    sinks.write_prices(initial.select(*STORE_FIELDS), f"{out}/store")
    merge_prices(spark, f"{out}/store", rows, f"{out}/staging-1")
    merge_prices(spark, f"{out}/store", rows, f"{out}/staging-2")
    return read_price_store(spark, f"{out}/store").select("ticker", "date", "adj_close", "volume", "line_id")


# Reference SQL (DuckDB): the result of the daily signal table job.
SIGNAL_TABLE_SQL = f"""
SELECT ticker, date, post_count, post_sentiment, headline_count, headline_sentiment, authors,
       retweets, favorites, adj_close, is_filled, ret
FROM ({DAILY_SIGNALS_SQL})
"""

# Reference SQL: the post archive after the merges, equal to one-shot deduplication.
POST_ARCHIVE_SQL = f"""
SELECT post_id, line_id, retweets, favorites, text FROM ({DEDUPE_POSTS_SQL})
"""

# Reference SQL: the price store after the merges, the latest line per ticker and date.
PRICE_STORE_SQL = f"""
SELECT ticker, date, adj_close, volume, line_id FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY line_id DESC) AS rn
  FROM ({VALID_PRICES_SQL})
) WHERE rn = 1
"""

# Reference SQL: saved or failed status of each listed (exchange, ticker).
PRICE_ARCHIVE_SQL = f"""
WITH s AS (SELECT ticker, count(*) AS n, min(date) AS first_date, max(date) AS last_date
           FROM ({VALID_PRICES_SQL}) GROUP BY ticker),
l AS (SELECT DISTINCT exchange, ticker FROM ({LISTINGS_SQL}))
SELECT l.exchange, l.ticker, CASE WHEN s.n IS NULL THEN 'failed' ELSE 'saved' END AS status,
       coalesce(s.n, 0) AS rows, s.first_date, s.last_date
FROM l LEFT JOIN s ON s.ticker = l.ticker
"""

# Reference SQL: the exported posts read back, which equal the valid posts' fields.
POST_EXPORT_SQL = f"""
SELECT username, ts, retweets, favorites, text, geo, post_id, permalink FROM ({VALID_POSTS_SQL})
"""

# Reference SQL: the report for the default ticker.
TICKER_REPORT_SQL = f"""
WITH target AS (SELECT ticker, company FROM ({RESOLVED_SQL.format(ticker="QI")}) WHERE status = 'ok'),
t AS (
  SELECT 'post' AS source, line_id, date, retweets, favorites, text FROM ({VALID_POSTS_SQL})
  UNION ALL
  SELECT 'headline', line_id, date, CAST(NULL AS INTEGER), CAST(NULL AS INTEGER), text FROM ({VALID_HEADLINES_SQL})
),
s AS (SELECT 'post' AS source, line_id, sentiment FROM ({POST_SENTIMENT_SQL})
      UNION ALL SELECT 'headline', line_id, sentiment FROM ({HEADLINE_SENTIMENT_SQL}))
SELECT t.source, t.line_id, t.date, t.retweets, t.favorites, s.sentiment, t.text
FROM t JOIN s ON s.source = t.source AND s.line_id = t.line_id, target g
WHERE contains(t.text, g.ticker) OR (g.company <> '' AND contains(t.text, g.company))
"""
