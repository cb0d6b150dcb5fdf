"""Sentence sentiment on a 0-4 scale from a polarity word list.

A sentence's class is ``2 + clamp(P - N, -2, 2)``, where P and N count the
words of the sentence (lower-cased runs of ``[a-z]`` joined by hyphens) that
the word list marks positive and negative. A text's sentiment is the mean of
its sentence classes weighted by sentence length in code points.

The word list is a dimension table of fixed size. It becomes hash-set literals,
one per polarity, so scoring is a projection with no join and no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlens.functions.text import WHITE_SPACE_RE2, sentences
from tickerlens.sources.headlines import VALID_HEADLINES_SQL
from tickerlens.sources.posts import VALID_POSTS_SQL

WORD_PATTERN = r"[a-z]+(?:-[a-z]+)*"


def words(sentence: Column) -> Column:
    return F.regexp_extract_all(F.lower(sentence), F.lit(WORD_PATTERN), 0)


def word_sets(lexicon: DataFrame) -> dict[int, list[str]]:
    """The word list grouped by polarity.

    Each group becomes an ``isin`` test, which Spark turns into a hash-set
    lookup, so a word costs the same however long the list is.
    """
    groups: dict[int, list[str]] = {}
    for r in lexicon.select("word", "polarity").collect():
        groups.setdefault(int(r["polarity"]), []).append(r["word"])
    return groups


def sentence_class(sentence: Column, lex: dict[int, list[str]]) -> Column:
    """Class 0..4 of one sentence: 2 plus the clamped sum of its words' polarities."""
    def add(total: Column, word: Column) -> Column:
        for polarity, group in sorted(lex.items()):
            total = total + F.when(word.isin(group), polarity).otherwise(0)
        return total

    # One pass, as the words of a sentence would be looked for anew in each.
    score = F.aggregate(words(sentence), F.lit(0), add)
    return (F.lit(2) + F.greatest(F.lit(-2), F.least(F.lit(2), score))).cast("int")


def scored_sentences(text: Column, lex: dict[int, list[str]]) -> Column:
    """Array of ``struct(pos, sentence, n_chars, class)`` for a text."""
    return F.transform(
        sentences(text),
        lambda s, i: F.struct(i.alias("pos"), s.alias("sentence"),
                              F.length(s).alias("n_chars"),
                              sentence_class(s, lex).alias("class")))


def weighted_sentiment(sents: Column) -> Column:
    """Sum(class * n_chars) / sum(n_chars); NULL when there is no sentence."""
    num = F.aggregate(sents, F.lit(0).cast("bigint"),
                      lambda acc, s: acc + s["class"] * s["n_chars"])
    den = F.aggregate(sents, F.lit(0).cast("bigint"), lambda acc, s: acc + s["n_chars"])
    return F.try_divide(num.cast("double"), den.cast("double"))


def dominant_class(sents: Column) -> Column:
    """Class of the longest sentence, the earliest on ties; 0 without sentences."""
    best = F.array_max(F.transform(
        sents, lambda s: F.struct(s["n_chars"].alias("n"), (-s["pos"]).alias("p"),
                                  s["class"].alias("c"))))
    return F.coalesce(best["c"], F.lit(0))


def sentiment_label(s: Column) -> Column:
    """Names of the weighted score, tested in this order."""
    return (F.when(s.isNull() | (s <= 0), "NOT_UNDERSTOOD")
            .when(s < 1.6, "NEGATIVE")
            .when(s <= 2, "NEUTRAL")
            .when(s < 5, "POSITIVE")
            .otherwise("NOT_UNDERSTOOD"))


def with_sentences(texts: DataFrame, lexicon: DataFrame, text_col: str = "text",
                   out: str = "sentences") -> DataFrame:
    """Add the scored sentence array of ``text_col`` as column ``out``."""
    return texts.withColumn(out, scored_sentences(F.col(text_col), word_sets(lexicon)))


def _sentences_sql(texts_sql: str) -> str:
    return f"""
WITH p AS (SELECT line_id, date, text FROM ({texts_sql})),
s AS (
  SELECT line_id, date,
    list_filter(string_split(regexp_replace(trim(regexp_replace(text, '{WHITE_SPACE_RE2}', ' ', 'g')),
                                            '([.!?]) ', '\\1' || chr(10), 'g'), chr(10)),
                lambda x: x <> '') AS parts
  FROM p
)
SELECT line_id, pos, sentence, CAST(length(sentence) AS INTEGER) AS n_chars FROM (
  SELECT line_id, CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS pos, unnest(parts) AS sentence
  FROM s)
"""


def _classes_sql(sentences_sql: str) -> str:
    return f"""
WITH s AS ({sentences_sql}),
w AS (SELECT line_id, pos, unnest(regexp_extract_all(lower(sentence), '{WORD_PATTERN}')) AS word FROM s),
sc AS (SELECT w.line_id, w.pos, sum(l.polarity) AS score FROM w JOIN lexicon l ON l.word = w.word
       GROUP BY w.line_id, w.pos)
SELECT s.line_id, s.pos, CAST(length(s.sentence) AS INTEGER) AS n_chars,
       CAST(2 + greatest(-2, least(2, coalesce(sc.score, 0))) AS INTEGER) AS class
FROM s LEFT JOIN sc ON sc.line_id = s.line_id AND sc.pos = s.pos
"""


def _sentiment_sql(texts_sql: str, classes_sql: str) -> str:
    return f"""
WITH c AS ({classes_sql}),
agg AS (SELECT line_id, count(*) AS n, sum(class * n_chars) AS num, sum(n_chars) AS den
        FROM c GROUP BY line_id)
SELECT p.line_id, p.date, CAST(coalesce(agg.n, 0) AS INTEGER) AS n_sentences,
       CAST(agg.num AS DOUBLE) / agg.den AS sentiment
FROM ({texts_sql}) p LEFT JOIN agg ON agg.line_id = p.line_id
"""


# Reference SQL (DuckDB): sentences of valid posts with position.
POST_SENTENCES_SQL = _sentences_sql(VALID_POSTS_SQL)
# Reference SQL: sentence lengths and classes of valid posts.
POST_SENTENCE_CLASSES_SQL = _classes_sql(POST_SENTENCES_SQL)
# Reference SQL: length-weighted sentiment of valid posts.
POST_SENTIMENT_SQL = _sentiment_sql(VALID_POSTS_SQL, POST_SENTENCE_CLASSES_SQL)
# Reference SQL: length-weighted sentiment of valid headlines.
HEADLINE_SENTIMENT_SQL = _sentiment_sql(
    VALID_HEADLINES_SQL, _classes_sql(_sentences_sql(VALID_HEADLINES_SQL)))


# Reference SQL: class of the longest sentence of each valid post (earliest on ties, 0 if none).
DOMINANT_SENTIMENT_SQL = f"""
WITH c AS ({POST_SENTENCE_CLASSES_SQL}),
r AS (SELECT line_id, class, row_number() OVER (PARTITION BY line_id ORDER BY n_chars DESC, pos ASC) AS rn
      FROM c)
SELECT p.line_id, CAST(coalesce(r.class, 0) AS INTEGER) AS dominant_class
FROM ({VALID_POSTS_SQL}) p LEFT JOIN r ON r.line_id = p.line_id AND r.rn = 1
"""

# Reference SQL: the label names of each valid post's weighted sentiment.
SENTIMENT_LABEL_SQL = f"""
SELECT line_id, sentiment,
  CASE WHEN sentiment IS NULL OR sentiment <= 0 THEN 'NOT_UNDERSTOOD'
       WHEN sentiment < 1.6 THEN 'NEGATIVE' WHEN sentiment <= 2 THEN 'NEUTRAL'
       WHEN sentiment < 5 THEN 'POSITIVE' ELSE 'NOT_UNDERSTOOD' END AS label
FROM ({POST_SENTIMENT_SQL})
"""

# Reference SQL: monthly count and share of valid posts per label.
TEXT_TONE_DRIFT_SQL = f"""
WITH l AS (SELECT s.line_id, s.label, p.date FROM ({SENTIMENT_LABEL_SQL}) s
           JOIN ({VALID_POSTS_SQL}) p ON p.line_id = s.line_id),
g AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month_start, label, count(*) AS posts
      FROM l GROUP BY 1, 2)
SELECT month_start, label, posts, posts / sum(posts) OVER (PARTITION BY month_start) AS share FROM g
"""


def with_scorer_sentences(texts: DataFrame, scorer, text_col: str = "text",
                          out: str = "sentences") -> DataFrame:
    """Sentences scored by a caller-supplied model instead of the word list.

    ``scorer`` is a zero-argument factory returning a function from a
    sentence to a class 0..4. It runs in an iterator pandas UDF, so the model
    is built once per task and applied to Arrow batches of sentence arrays;
    the splitting, lengths and weighting stay built-in expressions.
    """
    @F.pandas_udf("array<int>")
    def classes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = scorer()
        for batch in batches:
            yield batch.apply(lambda arr: [int(model(x)) for x in arr])

    with_classes = (texts.withColumn("_s", sentences(F.col(text_col)))
                    .withColumn("_c", classes(F.col("_s"))))
    scored = F.transform(F.col("_s"), lambda s, i: F.struct(
        i.alias("pos"), s.alias("sentence"), F.length(s).alias("n_chars"),
        F.get(F.col("_c"), i).alias("class")))
    return with_classes.withColumn(out, scored).drop("_s", "_c")
