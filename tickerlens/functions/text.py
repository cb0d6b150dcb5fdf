"""Text cleaning, entity extraction and sentence splitting as column expressions.

All of these run inside the JVM as built-in Spark functions, so they stay in
whole-stage code generation (higher-order array functions run interpreted but
still without Python).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex: with (?U) the class \s covers Unicode white space, non-breaking
# space included. A single plain space is no match, as it would be replaced by itself.
WHITESPACE_RUN = r"(?U) \s+|[\s&&[^ ]]\s*"
# A sentence ends at a space that directly follows '.', '!' or '?'.
SENTENCE_BREAK = r"(?<=[.!?]) "
# Collector's tag rule: the sign and then a run of letters, digits and '_'.
MENTION_PATTERN = r"@[\p{L}\p{N}_]*"
HASHTAG_PATTERN = r"#[\p{L}\p{N}_]*"
# Unicode white space (the White_Space property) as an RE2 class, for the reference SQL.
WHITE_SPACE_RE2 = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"


def normalize_text(text: Column) -> Column:
    """Join split tags (``# x`` -> ``#x``, ``@ x`` -> ``@x``), then collapse white space runs."""
    joined = F.replace(F.replace(text, F.lit("# "), F.lit("#")), F.lit("@ "), F.lit("@"))
    return F.regexp_replace(joined, WHITESPACE_RUN, " ")


def mentions(text: Column) -> Column:
    """All ``@`` tags in order, repeats kept; a bare ``@`` matches."""
    return F.regexp_extract_all(text, F.lit(MENTION_PATTERN), 0)


def hashtags(text: Column) -> Column:
    """All ``#`` tags in order, repeats kept; a bare ``#`` matches."""
    return F.regexp_extract_all(text, F.lit(HASHTAG_PATTERN), 0)


def sentences(text: Column) -> Column:
    """Sentences of a text: white space collapsed and trimmed, split after ``.``, ``!``, ``?``."""
    cleaned = F.trim(F.regexp_replace(text, WHITESPACE_RUN, " "))
    return F.filter(F.split(cleaned, SENTENCE_BREAK, -1), lambda s: s != "")


def split_once(line: Column, sep: str, name: str = "_f") -> Column:
    """``split(line, sep, -1)`` produced by a one-element generator, as column ``name``.

    A validity filter on fields of the split would otherwise be pushed below
    the projection by Catalyst and inline the split once per field it reads.
    Filters cannot move below a generator's output, so every consumer reads
    the one split.
    """
    return F.explode(F.array(F.split(line, sep, -1))).alias(name)
