"""Deleting runs of lines that an earlier document or place already holds.

Every document is a sequence of line hashes. Prefix doubling names, for each
line, the run of 1, 2, 4, ... lines that begins there: a run's name comes from
the names of its two halves, and equal runs have equal names. Two overlapping
runs of a power of two name a run of any length. The places that share a name
are the suffixes that share a prefix of that many lines, which is an interval
of the sequences' suffix array; of each interval the first place stays and the
others are copies.

A run counts from ``min_words`` words on. The shortest such runs that begin or end
at a line cover every line of every longest repeated run that has as many words,
so deleting them deletes exactly those. Names are joined, not sorted, so the
suffix array needs no global order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MIN_WORDS = 50
SPACES = " \t\n\x0b\x0c\r"


def _runs(docs: DataFrame, min_words: int) -> DataFrame:
    """For each line, the shortest runs of ``min_words`` words that begin and end there: name, place and lines."""
    levels = min_words.bit_length()
    lines = (docs.select("_id", "_hash", F.posexplode(F.split("text", "\n")).alias("line", "content"))
             .withColumn("content", F.btrim("content", F.lit(SPACES))).filter("content != ''")
             .select("_id", "_hash", "line", F.xxhash64("content").alias("r0"),
                     F.size(F.split("content", f"[{SPACES}]+")).cast("long").alias("words")))
    by_doc = Window.partitionBy("_id", "_hash")
    in_order = by_doc.orderBy("line")
    # Rows that repeat a document give each of its lines again.
    lines = (lines.withColumn("above", F.lag("line").over(in_order)).filter("above is null or above <> line").drop("above")
             .withColumn("at", F.row_number().over(in_order) - 1)
             .withColumn("after", F.sum("words").over(in_order.rowsBetween(Window.unboundedPreceding, 0))))
    for k in range(levels - 1):
        lines = lines.withColumn(f"r{k + 1}", F.xxhash64(f"r{k}", F.lead(f"r{k}", 2 ** k).over(in_order)))
    lines = (lines.withColumn("before", F.col("after") - F.col("words"))
             .withColumn("ahead", F.count(F.lit(1)).over(by_doc.orderBy("before").rangeBetween(0, min_words - 1)))
             .withColumn("behind", F.count(F.lit(1)).over(by_doc.orderBy("after").rangeBetween(1 - min_words, 0))))
    sequence = (lines.groupBy("_id", "_hash")
                .agg(F.sort_array(F.collect_list(F.struct("at", "line", "before", "after", "ahead", "behind",
                                                           F.array(*(f"r{k}" for k in range(levels))).alias("names")))).alias("seq")))

    def run(first: Column, size: Column) -> Column:
        level = F.length(F.bin(size)) - 1
        names = lambda i: F.get(F.get(F.col("seq"), i.cast("int"))["names"], level)
        last = first + size - 1
        return F.struct(F.xxhash64(size, names(first), names(last + 1 - F.pow(F.lit(2), level).cast("int"))).alias("name"),
                        F.get(F.col("seq"), first.cast("int"))["line"].alias("first"),
                        F.get(F.col("seq"), last.cast("int"))["line"].alias("last"))

    total = F.element_at("seq", -1)["after"]
    starting = F.transform(F.filter("seq", lambda x: total - x["before"] >= min_words), lambda x: run(x["at"], x["ahead"]))
    ending = F.transform(F.filter("seq", lambda x: x["after"] >= min_words), lambda x: run(x["at"] - x["behind"] + 1, x["behind"]))
    return (sequence.select("_id", "_hash", F.explode(F.array_distinct(F.concat(starting, ending))).alias("run"))
            .select("_id", "_hash", "run.*"))


def delete_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Delete later copies of repeated runs of whole lines from ``text``.

    Lines are equal if they are without outer white space. A run is lines in a row, blank ones between them included, with at least
    ``min_words`` words that also stand in a document of lower doc_id, or earlier
    in the same one. The first copy stays. Returns the given columns with the new
    text, and n_deleted (lines deleted, replacing a column of that name). A null or
    empty text stays as it is; a text that is one copy becomes empty. Rows equal in
    doc_id and text count as one document and are treated alike; a null doc_id comes first.
    """
    # The given columns travel in one, so their names cannot meet those used here.
    keyed = docs.select(F.struct("*").alias("_row"), F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_hash"))
    runs = _runs(docs.select(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_hash"), "text").filter("text is not null"), min_words)
    place = F.struct("_id", "_hash", "first")
    first = (runs.groupBy("name").agg(F.min(place).alias("place"), F.count(F.lit(1)).alias("copies"))
             .filter("copies > 1").drop("copies"))
    later = (runs.join(first, "name").filter(place > F.col("place"))
             .groupBy("_id", "_hash").agg(F.collect_set(F.struct("first", "last")).alias("_copies"))
             .select(F.col("_id").alias("_of_id"), F.col("_hash").alias("_of_hash"),
                     F.array_distinct(F.flatten(F.transform("_copies", lambda r: F.sequence(r["first"], r["last"])))).alias("_lines")))
    text = F.col("_row")["text"]
    kept = F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains("_lines", i))
    new = {"text": F.when(F.col("_lines").isNull(), text).otherwise(F.array_join(kept, "\n"))}
    return (keyed.join(later, F.col("_id").eqNullSafe(F.col("_of_id")) & (F.col("_hash") == F.col("_of_hash")), "left")
            .select(*(new.get(c, F.col("_row")[c]).alias(c) for c in docs.columns if c != "n_deleted"),
                    F.coalesce(F.size("_lines"), F.lit(0)).alias("n_deleted")))
