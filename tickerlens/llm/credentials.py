"""Credentials in texts, with weak parts reported only where they complete each other.

Three kinds stand on their own: assigned values (``password = ...``), access key
ids and long hexadecimal strings. A user name, a random-looking string or a
server address alone is no leak. Such weak parts are joined by position with
the other parts around them, and reported when an identifier and a secret lie
within reach of each other; an address needs both.

All work is column expressions and joins on (document, position bin). Texts are
read once and never shuffled; only the found spans are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlens.llm.stage import staged

VALUE = "[A-Za-z0-9+/_.=-]+"
ASSIGN = rf"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?({VALUE})"""
#: Kinds in the order in which spans that start together are listed: pattern, part, and whether it stands alone.
KINDS: dict[str, tuple[str, str, bool]] = {
    "assign": (ASSIGN, "secret", True),
    "access": ("AKIA[A-Z0-9]{16,}", "identifier", True),
    "hex": ("[0-9a-f]{24,}", "secret", True),
    "user": (rf"""\b((?i)user(?:_?name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?({VALUE})""", "identifier", False),
    "key": (r"(?<![A-Za-z0-9+/=_-])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])[A-Za-z0-9+/]{32,}={0,2}", "secret", False),
    "endpoint": (r"""\b[a-z][a-z0-9+]{1,12}://[^\s"'<>]{4,}|\b\d{1,3}(?:\.\d{1,3}){3}(?::\d+)?\b""", "endpoint", False),
}
MIN_VALUE = 6
#: Code points between two parts of one credential, at most.
REACH = 200
SPAN = "array<struct<start:int,rank:int,end:int>>"


def _spans(text: Column, hits: Column, kind: str) -> Column:
    """Positions of a kind's matches, from the lengths of the matches and of the text between them."""
    pattern, rank = KINDS[kind][0], list(KINDS).index(kind)
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), hits.alias("hit"))
    state = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("found"))
    long_enough = lambda hit: (F.length(F.regexp_extract(hit, pattern, 2)) >= MIN_VALUE) if kind == "assign" else F.lit(True)

    def step(acc: Column, part: Column) -> Column:
        start = acc["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"))
        found = F.when(part["hit"].isNotNull() & long_enough(part["hit"]), F.concat(acc["found"], F.array(span))).otherwise(acc["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    return F.when(F.size(hits) > 0, F.aggregate(parts, state, step, lambda acc: acc["found"])).otherwise(F.array().cast(SPAN))


def _near(weak: DataFrame, parts: DataFrame, part: str) -> DataFrame:
    """The weak spans with a span of ``part`` within reach: a join on position bins, confirmed by distance.

    A weak span is in each bin that it touches, another part also in those within reach of it.
    """
    weak = weak.withColumn("bin", F.explode(F.sequence(F.floor(F.col("start") / REACH), F.floor(F.col("end") / REACH))))
    others = (parts.filter(F.col("part") == part)
              .select(F.col("row").alias("o_row"), F.col("start").alias("o_start"), F.col("end").alias("o_end"),
                      F.explode(F.sequence(F.floor((F.col("start") - REACH) / REACH), F.floor((F.col("end") + REACH) / REACH))).alias("o_bin")))
    return weak.join(others, (F.col("row") == F.col("o_row")) & (F.col("bin") == F.col("o_bin"))
                     & (F.col("o_start") - F.col("end") <= REACH) & (F.col("start") - F.col("o_end") <= REACH), "left_semi").drop("bin").distinct()


def credential_spans(docs: DataFrame) -> DataFrame:
    """Find credentials in the whole ``text`` of every row.

    Returns doc_id, n_assign, n_access, n_hex, found (array of start, rank of the
    kind in KINDS and end, in code points with the end exclusive) of the kinds that
    stand alone, and linked (the same for weak kinds that others complete). A weak
    span that overlaps one that stands alone is left out. Null and empty texts have
    no spans; repeated rows are searched each on its own. Other columns are not read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    hits = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"),
                       *(F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias(f"hits_{k}") for k, (p, _, _) in KINDS.items()))
    spans = {k: _spans(F.col("text"), F.col(f"hits_{k}"), k) for k in KINDS}
    strong = [k for k, (_, _, alone) in KINDS.items() if alone]
    found = staged(hits.select("doc_id", F.monotonically_increasing_id().alias("row"), *(s.alias(k) for k, s in spans.items()))
                   .select("doc_id", "row", *(F.size(k).cast("long").alias(f"n_{k}") for k in strong),
                           F.array_sort(F.concat(*strong)).alias("found"),
                           F.concat(*(k for k in KINDS if k not in strong)).alias("weak")), "credential-spans")
    part_of = F.element_at(F.array(*(F.lit(part) for _, part, _ in KINDS.values())), F.col("rank") + 1)
    parts = (found.select("row", F.explode(F.concat("found", "weak")).alias("span")).select("row", "span.*")
             .withColumn("part", part_of))
    apart = F.filter("weak", lambda w: ~F.exists("found", lambda f: (f["start"] < w["end"]) & (w["start"] < f["end"])))
    weak = (found.filter(F.size("weak") > 0).select("row", F.explode(apart).alias("span")).select("row", "span.*")
            .withColumn("part", part_of))
    linked = (_near(weak.filter("part = 'identifier'"), parts, "secret")
              .unionByName(_near(weak.filter("part = 'secret'"), parts, "identifier"))
              .unionByName(_near(_near(weak.filter("part = 'endpoint'"), parts, "identifier"), parts, "secret"))
              .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "rank", "end"))).alias("linked")))
    return (found.join(linked, "row", "left")
            .select("doc_id", *(f"n_{k}" for k in strong), "found", F.coalesce("linked", F.array().cast(SPAN)).alias("linked")))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["rank"] + 1), s["start"], s["end"])), ",")
