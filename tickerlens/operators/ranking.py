"""Ranking rows within groups that may be very large.

A window partitioned by the group key sorts a whole group in one task, which
fails when one account or ticker holds a large share of all rows. Here the
rows are range-partitioned on (group, order) so that a hot group is split
over many partitions; each partition numbers its rows in sort order, a small
table of per-partition group counts gives each piece its offset, and the rank
is offset plus local position. The only group-sized state is that count
table, which has one row per (partition, group) pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.session import checkpoint_root


def rank_within(df: DataFrame, group: list[str], order: list[Column], out: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add a 1-based row number per ``group`` in the total ``order`` (ties must not occur)."""
    spark = df.sparkSession
    keys = [F.col(g) for g in group]
    ordered = ((df.repartitionByRange(partitions, *keys, *order) if partitions
                else df.repartitionByRange(*keys, *order))
               .sortWithinPartitions(*keys, *order)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_seq", F.monotonically_increasing_id()))
    checkpoint_root(spark)
    ordered = ordered.checkpoint()
    pieces = (ordered.groupBy("_part", *group)
              .agg(F.min("_seq").alias("_first"), F.count("*").alias("_n")))
    before = F.sum("_n").over(Window.partitionBy(*group).orderBy("_part")
                              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = pieces.withColumn("_offset", F.coalesce(before, F.lit(0)))
    ranked = ordered.join(offsets, ["_part", *group])
    rank = F.col("_offset") + (F.col("_seq") - F.col("_first")) + 1
    return ranked.withColumn(out, rank.cast("int")).drop("_part", "_seq", "_first", "_n", "_offset")
