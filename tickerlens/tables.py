"""Loading the named input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def num_partitions(df: DataFrame) -> int | None:
    """The number of partitions of ``df``'s plan, or None where the session has no RDD API."""
    try:
        return df.rdd.getNumPartitions()
    except Exception:
        return None


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over all cores when it has fewer input splits than cores.

    Line tables feed per-row parsing, tagging and scoring. A large input has
    many splits and is left as it is (no shuffle); a table stored in a few
    row groups would otherwise keep most cores idle through all that work.
    Since it has fewer splits than cores, the shuffle moves little data.
    """
    parts = num_partitions(df)
    if parts is None:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if parts < cores else df
