"""Further keywords for stocks: words that occur with a stock's known keywords more often than by chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlens.operators.mentions import TAG_MENTIONS_SQL
from tickerlens.operators.outcomes import LINK_PATTERN
from tickerlens.operators.posts import DEDUPE_POSTS_SQL

# Letters of any script, digits and '_', with case, as keywords are matched.
CASED_WORD_PATTERN = r"[\p{L}\p{Nd}_]+"
# Reached by chance once in 1,000 words (chi-squared with one degree of freedom).
MIN_SCORE = 10.83


def cased_words(text: Column) -> Column:
    """Distinct words of a text outside links."""
    return F.array_distinct(F.regexp_extract_all(F.regexp_replace(text, LINK_PATTERN, " "), F.lit(CASED_WORD_PATTERN), F.lit(0)))


def keyword_suggestions(posts: DataFrame, post_tags: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Per ticker and word, tagged posts that hold it, untagged ones that do, and a likelihood-ratio score.

    ``posts``: one row per post with ``text``; ``post_tags``: ``ticker, text`` per post and tagged ticker.
    Only words found with the ticker more often than by chance are kept, if they would also bring new
    posts and score at least ``min_score``. Counts are combined before any shuffle, so a frequent word
    meets at most one row per ticker.
    """
    by_word = posts.select(F.explode(cased_words(F.col("text"))).alias("word")).groupBy("word").agg(F.count("*").alias("holding"))
    by_ticker = post_tags.groupBy("ticker").agg(F.count("*").alias("tagged"))
    shared = (post_tags.select("ticker", F.explode(cased_words(F.col("text"))).alias("word"))
              .groupBy("ticker", "word").agg(F.count("*").alias("shared")))
    # One row of totals, so this join copies nothing but a number.
    counts = shared.join(by_word, "word").join(by_ticker, "ticker").crossJoin(F.broadcast(posts.agg(F.count("*").alias("posts"))))
    both, word, tag, n = (F.col(c) for c in ("shared", "holding", "tagged", "posts"))

    def part(found: Column, words: Column, tags: Column) -> Column:
        return F.when(found > 0, found * F.ln(found * n / (words.cast("double") * tags))).otherwise(0.0)

    score = 2 * (part(both, word, tag) + part(word - both, word, n - tag) + part(tag - both, n - word, tag)
                 + part(n - word - tag + both, n - word, n - tag))
    more = (both * n > word * tag) & (word > both)
    return counts.where(more).select("ticker", "word", "shared", (word - both).alias("new_posts"), score.alias("score")).where(F.col("score") >= min_score)


def _part_sql(found: str, words: str, tags: str) -> str:
    return f"CASE WHEN {found} > 0 THEN ({found}) * ln(({found}) / (CAST({words} AS DOUBLE) * ({tags}) / n)) ELSE 0 END"


# Reference SQL (DuckDB): words with their counts and scores per ticker.
KEYWORD_SUGGESTIONS_SQL = f"""
WITH d AS (SELECT line_id, text FROM ({DEDUPE_POSTS_SQL})),
w AS (SELECT DISTINCT line_id, unnest(regexp_extract_all(
        regexp_replace(text, '(?i)http[^\\t\\n\\x0B\\f\\r \\x{{85}}\\x{{A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}]*', ' ', 'g'),
        '{CASED_WORD_PATTERN}')) AS word FROM d),
t AS (SELECT d.line_id, t.ticker FROM d JOIN ({TAG_MENTIONS_SQL}) t ON t.source = 'post' AND t.line_id = d.line_id),
c AS (SELECT t.ticker, w.word, count(*) AS o FROM t JOIN w ON w.line_id = t.line_id GROUP BY ALL),
a AS (SELECT c.ticker, c.word, o, nw, nt, n
      FROM c JOIN (SELECT word, count(*) AS nw FROM w GROUP BY 1) x ON x.word = c.word
             JOIN (SELECT ticker, count(*) AS nt FROM t GROUP BY 1) y ON y.ticker = c.ticker, (SELECT count(*) AS n FROM d)),
s AS (SELECT *, 2 * ({_part_sql("o", "nw", "nt")} + {_part_sql("nw - o", "nw", "n - nt")}
                     + {_part_sql("nt - o", "(n - nw)", "nt")} + {_part_sql("n - nw - nt + o", "(n - nw)", "n - nt")}) AS score FROM a)
SELECT ticker, word, o AS shared, nw - o AS new_posts, score FROM s WHERE o * n > nw * nt AND nw > o AND score >= {MIN_SCORE}
"""
