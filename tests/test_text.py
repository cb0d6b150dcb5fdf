"""Text cleaning, sentence splitting and sentiment on the documented cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tickerlens.functions import sentiment as S
from tickerlens.functions import text as X

# A small word list and texts made up for the test.
TEST_LEXICON = [("good", 1), ("great", 1), ("strong", 1), ("happy", 1),
                ("bad", -1), ("weak", -1), ("poor", -1), ("sad", -1)]


@pytest.fixture(scope="module")
def lexicon(spark):
    return spark.createDataFrame(TEST_LEXICON, "word STRING, polarity INT")


def scored(spark, lexicon, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "line_id BIGINT, text STRING")
    lex = S.word_sets(lexicon)
    return (df.withColumn("s", S.scored_sentences(F.col("text"), lex))
            .select("line_id", "text", "s", S.weighted_sentiment(F.col("s")).alias("w"),
                    S.dominant_class(F.col("s")).alias("d"))
            .withColumn("label", S.sentiment_label(F.col("w"))).orderBy("line_id").collect())


CASES = [
    ("ACME is great. Bad day!", [(14, 3), (8, 1)], 2.272727, 3, "POSITIVE"),
    ("Good one. Poor one.", [(9, 3), (9, 1)], 2.0, 3, "NEUTRAL"),
    ("poor", [(4, 1)], 1.0, 1, "NEGATIVE"),
    ("bad and weak", [(12, 0)], 0.0, 0, "NOT_UNDERSTOOD"),
    ("", [], None, 0, "NOT_UNDERSTOOD"),
]


def test_documented_sentiment_cases(spark, lexicon):
    rows = scored(spark, lexicon, [c[0] for c in CASES])
    for row, (_, sents, w, d, label) in zip(rows, CASES):
        assert [(s.n_chars, s["class"]) for s in row.s] == sents
        assert (row.w is None and w is None) or row.w == pytest.approx(w, abs=1e-6)
        assert row.d == d and row.label == label


def test_sentences_collapse_space_and_count_code_points(spark, lexicon):
    rows = scored(spark, lexicon, ["  Up  big!  Next?  🔥 done. ", "unhappy GOOD-looking day"])
    assert [s.sentence for s in rows[0].s] == ["Up big!", "Next?", "🔥 done."]
    assert [s.n_chars for s in rows[0].s] == [7, 5, 7]
    assert [s["class"] for s in rows[1].s] == [2]


def test_long_word_list_scores_each_text_alike(spark, lexicon):
    more = spark.range(60_000).selectExpr("concat('filler-', translate(cast(id as string), '0123456789', 'abcdefghij')) word", "1 polarity")
    # Two rows with one line id, as a post and a headline may have; made up for the test.
    df = spark.createDataFrame([(1, "Great day. Bad news!"), (1, "filler-bc filler-d. Sad!")], "line_id BIGINT, text STRING")
    long = S.with_sentences(df, lexicon.union(more)).collect()
    short = S.with_sentences(df, lexicon).collect()
    assert long[0].sentences == short[0].sentences
    assert [x["class"] for x in long[1].sentences] == [4, short[1].sentences[1]["class"]]


def test_normalize_and_entities(spark):
    df = spark.createDataFrame([("Go # ZORB and @ bob  now ! #café a@b.com # @",)], "t STRING")
    row = df.select(X.normalize_text(F.col("t")).alias("n")).select(
        "n", X.mentions(F.col("n")).alias("m"), X.hashtags(F.col("n")).alias("h")).first()
    assert row.n == "Go #ZORB and @bob now ! #café a@b.com #@"
    assert row.m == ["@bob", "@b", "@"]
    assert row.h == ["#ZORB", "#café", "#"]


def test_supplied_scorer_replaces_word_list(spark):
    df = spark.createDataFrame([(1, "Up big! Down."), (2, "")], "line_id BIGINT, text STRING")

    def factory():
        return lambda sentence: 4 if "Up" in sentence else 0

    rows = {r.line_id: r for r in S.with_scorer_sentences(df, factory)
            .select("line_id", "sentences", S.weighted_sentiment(F.col("sentences")).alias("w")).collect()}
    assert [(s.sentence, s.n_chars, s["class"]) for s in rows[1].sentences] == [("Up big!", 7, 4), ("Down.", 5, 0)]
    assert rows[1].w == pytest.approx(28 / 12) and rows[2].w is None
