"""The stages of the corpus pipeline on small documents built here; all texts are made up for the tests."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tickerlens.llm import language_id, line_dedup
from tickerlens.llm.stage import tidy

WORDS = {"en": "the river and a stone under quiet water that was yellow with spring letters from every window table",
         "de": "der Fluss und ein Stein unter stillem Wasser das gelb war mit Briefen aus jedem Fenster dem Tisch"}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, words, lang="en"):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS[lang].split()) + rng.choice(["", "", str(rng.randrange(90))]) for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A folder of tables, and what should be left of its documents."""
    path = str(tmp_path_factory.mktemp("corpus"))
    item, passage = prose("item", 40), prose("passage", 60)
    texts = {i: prose(i, 120, "de" if i % 3 else "en") for i in range(40)}
    texts |= {40: None, 41: "", 42: " \n ", 43: "🙂 — 12 …", 44: texts[1], 45: texts[2] + " more", 46: texts[3] + "\n" + passage,
              47: prose(47, 120) + "\n" + passage, 48: prose(48, 50) + " " + item + " " + prose(49, 50)}
    rows = [(i, t, None if i % 10 == 9 else "de" if i % 3 else "en", None, len(t or "")) for i, t in texts.items()]
    rows += [rows[5], rows[5], rows[44]]  # repeated rows
    spark.createDataFrame(rows, SCHEMA).withColumn("_id", F.lit("clash")).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_leave_out_what_they_find(spark, folder):
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, folder)
        if name != "encoding":
            assert out.columns == docs.columns
        path = f"{folder}/{name.replace(' ', '-')}"
        out.write.parquet(path)
        docs = spark.read.parquet(path)
        left[name] = sorted(r.doc_id for r in docs.select("doc_id").collect())
        if name == "repeated lines":
            cut = docs.filter("doc_id = 47").first()
            assert cut.text == prose(47, 120) and cut.n_chars == len(cut.text) and cut["_id"] == "clash"
    everything = [*range(40), 5, 5, 44, 45, 46, 47, 48]
    assert left["language"] == sorted([*everything, 44])
    # The copy of document 1 is one repeated run of lines, so nothing of it is left.
    assert left["repeated lines"] == sorted(i for i in everything if i != 44)
    assert left["near duplicates"] == sorted(i for i in left["repeated lines"] if i != 45)
    assert left["benchmark copies"] == left["encoding"] == [i for i in left["near duplicates"] if i != 48]


def test_pipeline_of_an_empty_table(spark, folder, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_texts_without_letters_have_no_language(spark):
    texts = [(i, t) for i, t in enumerate(["🙂 — …", "§ 12 ½ €", "– the –", "你好", "é", None])]
    model = language_id.fit([prose(i, 80, lang) for i in range(20) for lang in WORDS], [*WORDS] * 20)
    got = {r.doc_id: r for r in language_id.label_languages(spark.createDataFrame(texts, "doc_id long, text string"), model).collect()}
    assert [got[i].lang_pred == language_id.UNKNOWN for i in range(6)] == [True, True, False, False, False, True]
    assert got[0].score == 0 and got[2].lang_pred == "en"


def test_line_dedup_keeps_all_columns(spark):
    text = prose(1, 60)
    names = ["_id", "_hash", "_lines", "_of_id", "_of_hash", "_row", "a.b"]
    docs = spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string").withColumns({n: F.lit(n) for n in names})
    got = {r.doc_id: r for r in line_dedup.delete_repeated_lines(docs).collect()}
    assert (got[1].text, got[2].text, got[2].n_deleted) == (text, "", 1)
    assert all(got[2][n] == n for n in names)


def test_a_worker_gives_back_the_memory_of_a_finished_step():
    def resident():
        with open("/proc/self/statm") as f:
            return int(f.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6

    kept = []

    def step(batches):
        # Many small pieces, of which the last one stays and so holds the memory before it.
        pieces = [np.ones(2_000, np.uint8) for _ in range(100_000)]
        kept.append(pieces[-1])
        yield from batches

    batch = pa.RecordBatch.from_pydict({"a": [1, 2]})
    before = resident()
    assert list(tidy(step)([batch])) == [batch]
    assert resident() - before < 60
