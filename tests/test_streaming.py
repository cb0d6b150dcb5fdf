"""Streaming ingest: late files, many files per landing, stop and restart."""

import os

from pyspark.sql import functions as F

from tickerlens import tables
from tickerlens.plans.inputs import Inputs
from tickerlens.streaming import ingest


def land(df, folder, files, days_old=0):
    """Write ``df`` as ``files`` Parquet files, with file times ``days_old`` days back."""
    df.repartition(files).write.parquet(folder)
    for name in os.listdir(folder):
        path = os.path.join(folder, name)
        then = os.path.getmtime(path) - 86_400 * days_old
        os.utime(path, (then, then))


def test_a_file_that_is_ten_days_old_is_still_read(spark, sf0001, tmp_path):
    lines = tables.load(spark, sf0001, "post_lines")
    out = str(tmp_path)
    run = lambda: ingest.ingest_posts(spark, f"{out}/in/*", f"{out}/archive", f"{out}/bad", f"{out}/cp")
    land(lines.where("line_id % 2 = 0"), f"{out}/in/new", 1)
    run()
    land(lines.where("line_id % 2 = 1"), f"{out}/in/late", 1, days_old=10)
    run()
    want = Inputs(spark, sf0001).posts.select("line_id")
    got = spark.read.parquet(f"{out}/archive").select("line_id")
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_first_landings_do_not_depend_on_the_files(spark, sf0001, tmp_path):
    lines = tables.load(spark, sf0001, "post_lines")
    middle = lines.agg(F.percentile_approx("landed_at", 0.5)).first()[0]
    out = str(tmp_path)
    run = lambda: ingest.stream_dedupe_posts(spark, f"{out}/in/*", f"{out}/first", f"{out}/cp")
    land(lines.where(F.col("landed_at") < F.lit(middle)), f"{out}/in/a", 12)
    run()
    land(lines.where(F.col("landed_at") >= F.lit(middle)), f"{out}/in/b", 12)
    run()
    run()
    got = spark.read.parquet(f"{out}/first").select("post_id", "line_id")
    want = (Inputs(spark, sf0001).posts.groupBy("post_id").agg(F.min(F.struct("landed_at", "line_id")).alias("f"))
            .select("post_id", "f.line_id"))
    assert got.count() == want.count() and got.exceptAll(want).count() == 0
