"""Streaming ingest of post lines, headline lines and timeline pages."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerlens.functions import sentiment as S
from tickerlens.operators import mentions as M
from tickerlens.plans.jobs import latest_copy, timeline_posts
from tickerlens.sources import headlines as H
from tickerlens.sources import posts as SP
from tickerlens.sources import timeline as TL

POST_LINES_SCHEMA = "line_id BIGINT, path STRING, line STRING, landed_at TIMESTAMP"
HEADLINE_LINES_SCHEMA = "line_id BIGINT, line STRING, landed_at TIMESTAMP"
PAGES_SCHEMA = "page_id BIGINT, account STRING, fetched_at TIMESTAMP, body STRING"

# The file source skips files older than this against the newest one seen; a late file must never be.
MAX_FILE_AGE = "36500d"

ARCHIVE_COLUMNS = ["line_id", "username", "ts", "date", "retweets", "favorites", "text", "geo",
                   "post_id", "landed_at"]


def read_landing(spark: SparkSession, landing: str, schema: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``landing``, oldest first, however old they are.

    A run takes all landed files as one micro-batch; ``max_files`` splits it, for
    jobs whose result does not depend on which files meet in a batch.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", False).option("maxFileAge", MAX_FILE_AGE)
    return (reader.option("maxFilesPerTrigger", max_files) if max_files else reader).parquet(landing)


def _run(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
    return query


def _file_sink(df: DataFrame, path: str, checkpoint: str, name: str) -> StreamingQuery:
    return (df.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", f"{checkpoint}/{name}")
            .trigger(availableNow=True).start(path))


def ingest_posts(spark: SparkSession, landing: str, archive: str, quarantine: str,
                 checkpoint: str, max_files: int | None = None) -> None:
    """Append every newly landed valid post line to ``archive`` and rejects to ``quarantine``.

    Both sinks are Spark's file sink, which commits each micro-batch once in
    its own log, so restarts neither lose nor repeat lines.
    """
    parsed = SP.parse_post_lines(read_landing(spark, landing, POST_LINES_SCHEMA, max_files))
    valid = parsed.where(F.col("reason") == "ok").select(*ARCHIVE_COLUMNS)
    rejected = parsed.where(F.col("reason") != "ok").select("line_id", "path", "line", "reason", "landed_at")
    _run(_file_sink(valid, archive, checkpoint, "archive"))
    _run(_file_sink(rejected, quarantine, checkpoint, "quarantine"))


def ingest_headlines(spark: SparkSession, landing: str, lexicon: DataFrame, table: str,
                     quarantine: str, checkpoint: str, max_files: int | None = None) -> None:
    """Score newly landed valid headline lines into ``table``; rejects go to ``quarantine``."""
    lex = S.word_sets(lexicon)
    parsed = H.parse_headline_lines(read_landing(spark, landing, HEADLINE_LINES_SCHEMA, max_files))
    valid = (parsed.where(F.col("reason") == "ok")
             .withColumn("sentiment", S.weighted_sentiment(S.scored_sentences(F.col("text"), lex)))
             .select("line_id", "date", "text", "sentiment", "landed_at"))
    rejected = parsed.where(F.col("reason") != "ok").select("line_id", "line", "reason", "landed_at")
    _run(_file_sink(valid, table, checkpoint, "table"))
    _run(_file_sink(rejected, quarantine, checkpoint, "quarantine"))


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB: on the executors' disks, not in their memory.

    A query that is restarted keeps the kind of store it began with.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _latest_per_batch(out: str, key: list[str]):
    """A ``foreachBatch`` writer that stores each batch under ``batch=<id>``, replacing a replay."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(out))
    return write


def stream_daily_mentions(spark: SparkSession, landing: str, listings: DataFrame, out: str,
                          checkpoint: str, max_files: int | None = None) -> None:
    """Running count of tagged posts per ticker and post date, with no lateness cut-off.

    The counts live in the checkpointed state store; every micro-batch emits
    the keys it changed (update mode) under its batch id, and the current
    answer is the newest value per key (``current_mentions``). State holds one
    entry per ticker and date, bounded by listings times calendar days.
    """
    parsed = SP.parse_post_lines(read_landing(spark, landing, POST_LINES_SCHEMA, max_files))
    posts = parsed.where(F.col("reason") == "ok").select("line_id", "date", "text")
    tagged = M.tag_substring(posts, M.ticker_keywords(listings))
    counts = tagged.groupBy("ticker", "date").agg(F.count("*").alias("mentions"))
    query = (counts.writeStream.outputMode("update")
             .option("checkpointLocation", f"{checkpoint}/mentions")
             .foreachBatch(_latest_per_batch(out, ["ticker", "date"]))
             .trigger(availableNow=True).start())
    _run(query)


def current_mentions(spark: SparkSession, out: str) -> DataFrame:
    """The newest count per (ticker, date) over the batches written by ``stream_daily_mentions``."""
    return (spark.read.parquet(out).groupBy("ticker", "date")
            .agg(F.max_by("mentions", "batch").alias("mentions")))


def stream_dedupe_posts(spark: SparkSession, landing: str, out: str, checkpoint: str) -> None:
    """Emit each post id once, at its first landing (earliest ``landed_at``, then smaller line id).

    The state store keeps, per post id, its first copy and the timestamp of
    the micro-batch that first saw it. A batch emits only ids first seen in
    that batch; replays reuse the recorded batch timestamp, so a restart
    emits nothing twice. The state grows with the distinct post ids and so
    lies on disk. All files landed since the last run form one batch, so
    the copy emitted does not depend on how lines are split into files.
    """
    parsed = SP.parse_post_lines(read_landing(spark, landing, POST_LINES_SCHEMA))
    posts = parsed.where(F.col("reason") == "ok").select(
        "post_id", "line_id", "landed_at", F.current_timestamp().alias("seen"))
    firsts = posts.groupBy("post_id").agg(
        F.min(F.struct("landed_at", "line_id")).alias("first"),
        F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen"))

    def emit(batch: DataFrame, batch_id: int) -> None:
        new = (batch.where(F.col("first_seen") == F.col("last_seen"))
               .select("post_id", "first.line_id", "first.landed_at"))
        _latest_per_batch(out, ["post_id"])(new, batch_id)

    with state_on_disk(spark):
        query = (firsts.writeStream.outputMode("update")
                 .option("checkpointLocation", f"{checkpoint}/dedupe")
                 .foreachBatch(emit).trigger(availableNow=True).start())
    _run(query)


def ingest_pages(spark: SparkSession, landing: str, archive: str, checkpoint: str,
                 max_files: int | None = None) -> None:
    """Append the posts of newly landed timeline pages (blank pages skipped) to ``archive``."""
    pages = TL.scan_timeline_pages(read_landing(spark, landing, PAGES_SCHEMA, max_files))
    _run(_file_sink(timeline_posts(pages), archive, checkpoint, "pages"))


def archived_posts(spark: SparkSession, archive: str) -> DataFrame:
    """One row per post id of a page archive: the copy of the latest fetch."""
    return latest_copy(spark.read.parquet(archive))
