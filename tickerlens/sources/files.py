"""Reading raw line files (collected posts, headlines, listings, prices, watch lists) from storage.

The readers in this package take a table of lines with ``line_id`` and
``path``; this module builds that table from files on disk with the text
source, so a deployment can point the same readers at landed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_line_files(spark: SparkSession, glob: str, root: str | None = None) -> DataFrame:
    """One row per physical line of the files matching ``glob``: ``line_id, path, line, landed_at``.

    ``path`` is the file path, relative to ``root`` when given. ``line_id`` is
    unique and increases in file order within a file (Spark reads a file's
    splits in order of their offsets, and ids grow with the split index).
    ``landed_at`` is when the file was last changed.
    """
    # Spark gives the path URL-encoded, but leaves '+' as it is.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    lines = spark.read.text(glob).select(F.col("value").alias("line"), path.alias("path"),
                                         F.col("_metadata.file_modification_time").alias("landed_at"))
    if root is not None:
        prefix = root.rstrip("/") + "/"
        lines = lines.withColumn("path", F.regexp_replace(
            "path", "^(file:)?" + _quote(prefix), ""))
    return lines.select(F.monotonically_increasing_id().alias("line_id"), "path", "line", "landed_at")


def read_folder(spark: SparkSession, folder: str, headline_file: str = "headlines.csv") -> dict[str, DataFrame]:
    """The raw line tables of a folder of collected files, by table name.

    Expected are ``twitter/<account>.csv``, ``stock_dataset/tickers/<exchange>.csv``,
    ``stock_dataset/<exchange>/<SYMBOL>.csv`` and the headline file.
    """
    folder = folder.rstrip("/")
    stocks = read_line_files(spark, f"{folder}/stock_dataset/*/*.csv")
    return {
        "post_lines": read_line_files(spark, f"{folder}/twitter/*.csv"),
        "headline_lines": read_line_files(spark, f"{folder}/{headline_file}"),
        "listing_lines": read_line_files(spark, f"{folder}/stock_dataset/tickers/*.csv"),
        "price_lines": stocks.where(~F.col("path").rlike("/tickers/[^/]+$")),
    }


def _quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch not in "/_-" else ch for ch in text)
