"""Corpus operators on small rows built here; all texts are made up for the tests."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickerlens.llm import (
    bpe,
    credentials,
    decontamination,
    fertility,
    graded_quality,
    jaccard_join,
    katz,
    language_id,
    licences,
    line_dedup,
)
from tickerlens.llm.components import connected_components

ODD = [None, "", "   \n\t", "a", "ß", "x" * 30_000, "word " * 4_000, "!!! ###", "same text here\nsame text here", "same text here\nsame text here"]


def documents(spark, texts, **more):
    """Documents with ids from 0, and columns whose names the operators use themselves."""
    extra = "".join(f", {k} {t}" for k, (t, _) in more.items())
    rows = [(i, t, *(v[i] for _, v in more.values())) for i, t in enumerate(texts)]
    return (spark.createDataFrame(rows, f"doc_id long, text string{extra}")
            .withColumns({c: F.lit("clash") for c in ("name", "n", "key", "row", "score", "words", "bitmap")}))


def prose(seed, words, vocabulary="the of and report market river stone quiet yellow window table under spring letter"):
    rng = random.Random(seed)
    return " ".join(rng.choice(vocabulary.split()) + rng.choice(["", "", str(rng.randrange(50))]) for _ in range(words))


def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string")


def test_encoding_equals_the_tokenizers_library(spark):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE))
    rng = random.Random(3)
    parts = ["a", "th", "ing", " ", "'s", "1", "é", "é", "Σ", "İ", "\x1c", " ", "<|endoftext|>", "日本", "!?", "\n", "🙂", "aaa", "\x00"]
    texts = [*ODD, *("".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(300))]
    got = {r.doc_id: r for r in bpe.encode_documents(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].tokens == want and got[i].n_tokens == len(want)
        assert got[i].decoded == library.decode(want, skip_special_tokens=False)
    digest = bpe.encode_documents(documents(spark, ["a small text"]), digests=True).first()
    ids = np.array(library.encode("a small text", add_special_tokens=False).ids, "<u4")
    assert digest.ids_sha256 == hashlib.sha256(ids.tobytes()).hexdigest()
    assert bpe.encode_documents(empty(spark)).count() == 0


def test_languages_of_plain_odd_and_mixed_texts(spark):
    words = {"aa": "karo melin tosak virul penat", "bb": "ghysst ppfen quaowe zzitth oughk"}
    texts = [prose(i, 60, words["aa" if i % 2 else "bb"]) for i in range(60)]
    model = language_id.fit_labelled(documents(spark, texts, lang=("string", ["aa" if i % 2 else "bb" for i in range(60)])))
    mixed = prose(1, 40, words["aa"]) + " " + prose(2, 20, words["bb"])
    got = language_id.label_languages(documents(spark, [*texts, *ODD, mixed]), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got[:60]] == ["bb", "aa"] * 30
    assert [r.lang_pred == "und" for r in got[60:60 + len(ODD)]] == [t is None or not re.search(r"[^\W\d_]", t) for t in ODD]
    assert got[-1].lang_pred == "aa" and 0.5 < got[-1].score < 0.8 and got[-1].n_switches == 1
    assert all(0 <= r.score <= 1 for r in got)
    nothing = language_id.fit_labelled(empty(spark))
    assert {r.lang_pred for r in language_id.label_languages(documents(spark, ["a b"]), nothing).collect()} == {"und"}


def test_label_chances_equal_those_over_all_paths():
    rng = np.random.default_rng(0)
    scores, start, change = rng.normal(size=(5, 2)), rng.normal(size=2), rng.normal(size=(2, 2))
    got = language_id.forward_backward(scores, np.array([True, False, False, True, False]), start, change)
    want, pairs = np.zeros((5, 2)), np.zeros((2, 2))
    for first, size in ((0, 3), (3, 2)):
        total, part, hops = 0, np.zeros((size, 2)), np.zeros((2, 2))
        for path in np.ndindex(*[2] * size):
            w = np.exp(start[path[0]] + sum(scores[first + i, k] for i, k in enumerate(path)) + sum(change[a, b] for a, b in zip(path, path[1:])))
            total += w
            part[np.arange(size), path] += w
            for a, b in zip(path, path[1:]):
                hops[a, b] += w
        want[first:first + size] = part / total
        pairs += hops / total
    assert np.allclose(got.label, want) and np.allclose(got.pairs, pairs)


def test_quality_counts_equal_plain_ones(spark):
    texts = [*ODD, *(prose(i, 80) + "\nline one\nline one\n \n##" for i in range(30)), "a b c a b c a b d"]
    for r in fertility.quality_verdicts(documents(spark, texts, lang=("string", [None] * len(texts)))).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        seen = {w for w in windows if windows.count(w) > 1} if len(windows) < 500 else set(windows)
        repeated = {i + k for i, w in enumerate(windows) if w in seen for k in range(3)}
        if len(windows) >= 500:
            repeated = set(range(len(words)))
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r.base_failed and r.kept)
    assert fertility.quality_verdicts(empty(spark)).count() == 0


def test_grades_follow_telling_words(spark):
    rng = random.Random(1)
    grades = [rng.randrange(3) for _ in range(400)]
    texts = [prose(i, 60) + {0: " horrid", 1: " middling", 2: ""}[g] for i, g in enumerate(grades)]
    ratings = spark.createDataFrame([(i, g) for i, g in enumerate(grades[:200])] + [(399, None)], "doc_id long, grade int")
    got = graded_quality.graded_documents(documents(spark, [*texts, *ODD]), ratings).orderBy("doc_id").collect()
    assert sum(r.kept == (g == 2) for r, g in zip(got[200:400], grades[200:])) >= 190
    assert not any(r.kept for r in got[400:403])
    assert all(0 <= r.expected_grade <= 2 for r in got)
    assert graded_quality.graded_documents(documents(spark, ["a"]), ratings.limit(0)).count() == 1


def test_benchmark_copies_whole_and_edited(spark):
    items = [prose(100 + i, 40) for i in range(5)]
    edited = items[1].split()
    edited[10], edited[25] = "changed", "other"
    del edited[30]
    texts = [*ODD, *(prose(i, 200) for i in range(20)), prose(50, 50) + "\n" + items[0].upper() + " " + prose(51, 50), " ".join(edited), items[2], items[2]]
    bench = spark.createDataFrame([*enumerate(items), (5, None), (6, ""), (7, items[0])], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.score for r in decontamination.benchmark_copies(documents(spark, texts), bench).collect()}
    n = len(texts)
    assert set(got) == {(n - 4, 0), (n - 4, 7), (n - 3, 1), (n - 2, 2), (n - 1, 2)}
    assert got[n - 2, 2] == 1 and 0.7 < got[n - 3, 1] < 1
    blocks = decontamination.benchmark_copies(documents(spark, texts), bench, block_chars=300)
    assert {(r.doc_id, r.item_id) for r in blocks.collect()} == set(got)
    assert decontamination.benchmark_copies(documents(spark, texts), bench.limit(0)).count() == 0


@pytest.mark.parametrize("copied", [False, True])
def test_benchmark_copies_with_edits_all_along(spark, copied):
    def edited(text, places):
        return " ".join(f"edit{i}" if i in places else w for i, w in enumerate(text.split()))

    short, long = (" ".join(f"{w}{i}" for i, w in enumerate(prose(k, n).split())) for k, n in ((1, 15), (2, 48)))
    texts = [edited(short, {7}), *(edited(long, set(range(every - 1, 48, every))) for every in (6, 7, 8)), *([short, long] * copied)]
    bench = spark.createDataFrame([(0, short), (1, long)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.score for r in decontamination.benchmark_copies(documents(spark, texts), bench).collect()}
    assert set(got) == {(0, 0), (1, 1), (2, 1), (3, 1), *([(4, 0), (5, 1)] * copied)}
    assert got[0, 0] == pytest.approx(0.9) and got[3, 1] > got[1, 1] > 0.7


def test_shared_words_are_counted_as_often_as_both_sides_hold_them():
    rng = np.random.default_rng(6)
    left, right = rng.integers(0, 6, (40, 9)).astype(np.uint64), rng.integers(0, 6, (40, 14)).astype(np.uint64)
    want = [sum(min((a == w).sum(), (b == w).sum()) for w in range(1, 6)) for a, b in zip(left, right)]
    assert decontamination.shared_words(left, right).tolist() == want


def test_alignment_equals_the_cell_by_cell_one():
    rng = np.random.default_rng(5)
    left, right = rng.integers(1, 4, (40, 9)).astype(np.uint64), rng.integers(1, 4, (40, 14)).astype(np.uint64)
    score, _ = decontamination.align(left, right)
    for a, b, got in zip(left, right, score):
        h = np.zeros((len(a) + 1, len(b) + 1))
        for i in range(len(a)):
            for j in range(len(b)):
                h[i + 1, j + 1] = max(0, h[i, j] + (1 if a[i] == b[j] else -decontamination.MISMATCH), h[i, j + 1] - decontamination.GAP, h[i + 1, j] - decontamination.GAP)
        assert got == pytest.approx(h.max())


def test_credentials_and_the_weak_parts_they_complete(spark):
    access, secret = "AKIA" + "Q2" * 8, "aB3" * 12  # made-up credentials
    texts = [*ODD, f"é🙂 {access} and {secret} at https://files.example/x", f"{secret} alone, https://files.example/x", "secret=token = abcdefg",
             'API_KEY": "abc123=="', "Token:short password=longenough", "0123456789abcdef" * 2, access + " " * 500 + secret]
    rows = {r.doc_id: r for r in credentials.credential_spans(documents(spark, texts)).withColumn("base", credentials.listed(F.col("found")))
            .withColumn("more", credentials.listed(F.col("linked"))).collect()}
    n = len(ODD)
    assert len(rows) == len(texts) and not any(rows[i].base or rows[i].more for i in range(n))
    first = texts[n]
    assert rows[n].base == f"access:3:{3 + len(access)}"
    assert rows[n].more == f"key:{first.index(secret)}:{first.index(secret) + len(secret)},endpoint:{first.index('https')}:{len(first)}"
    assert [rows[n + i].base for i in range(1, 6)] == ["", "", "assign:0:19", "assign:12:31", "hex:0:32"]
    assert not any(rows[n + i].more for i in range(1, 7))


def test_weak_parts_link_at_every_offset_within_reach(spark):
    access = "AKIA" + "Q2" * 8  # made-up credentials, as are the keys
    texts, want = [], []
    for size in (40, 300, 1600):
        for before in range(0, 200, 13):
            for gap in (195, 200, 201):
                key = ("aB3x" * size)[:size]
                texts += [" " * before + key + " " * gap + access, " " * before + access + " " * gap + key]
                want += [f"key:{before}:{before + size}" * (gap <= 200), f"key:{before + len(access) + gap}:{before + len(access) + gap + size}" * (gap <= 200)]
    got = credentials.credential_spans(documents(spark, texts)).select("doc_id", credentials.listed(F.col("linked")).alias("more")).orderBy("doc_id").collect()
    assert [r.more for r in got] == want


def test_repeated_line_runs(spark):
    a, b, c, d, e = (prose(i, 20) for i in range(5))
    texts = [*ODD[:8], "\n".join([a, b, "", c, "tail"]), "\n".join(["head", a, b, "", c, d]), "\n".join([a, b, e]), "\n".join([a, b, c, "x", a, b, c])]
    got = {r.doc_id: r for r in line_dedup.delete_repeated_lines(documents(spark, texts)).collect()}
    assert [got[i].text for i in range(9)] == texts[:9]
    assert got[9].text == "head\n" + d and got[9].n_deleted == 4
    assert got[10].text == texts[10]  # 40 words are too few
    assert got[11].text == "x"
    assert line_dedup.delete_repeated_lines(empty(spark)).count() == 0


def test_rows_that_repeat_a_document_share_its_line_runs(spark):
    a, b, c = (prose(i, 20) for i in range(3))
    passage = "\n".join([a, b, c])
    rows = [(1, passage + "\nfirst"), (1, passage + "\nfirst"), (2, passage + "\nsecond"), (3, "third\n" + passage), (3, "third\n" + passage)]
    got = line_dedup.delete_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text, r.n_deleted) for r in got) == [(1, rows[0][1], 0)] * 2 + [(2, "second", 3)] + [(3, "third", 3)] * 2


@pytest.mark.parametrize("seed", range(3))
def test_deleted_lines_equal_those_of_all_repeated_runs(spark, seed):
    rng, least = random.Random(seed), 5
    texts = ["\n".join(" ".join("ab"[rng.randrange(2)] for _ in range(rng.randrange(4))) for _ in range(rng.randrange(12))) for _ in range(12)]
    docs = [[(i, line.strip()) for i, line in enumerate(t.split("\n")) if line.strip()] for t in texts]
    seen, gone = set(), [set() for _ in texts]
    for k, lines in enumerate(docs):
        for i in range(len(lines)):
            for j in range(i + 1, len(lines) + 1):
                run = tuple(line for _, line in lines[i:j])
                if sum(len(line.split()) for line in run) >= least:
                    if run in seen:
                        gone[k] |= set(range(lines[i][0], lines[j - 1][0] + 1))
            for j in range(i + 1, len(lines) + 1):
                seen.add(tuple(line for _, line in lines[i:j]))
    got = line_dedup.delete_repeated_lines(documents(spark, texts), min_words=least).orderBy("doc_id").collect()
    twins = {t for t in texts if texts.count(t) > 1}
    assert [r.n_deleted for r in got if r.text not in twins] == [len(g) for r, g in zip(got, gone) if r.text not in twins]


def test_licence_notices(spark):
    texts = [prose(i, 30) for i in range(200)] + ["Licensed under the Apache License, Version 2.0.", prose(1, 9) + "\nReleased under the MIT License.",
                                                   "You need permission to fish here", None, ""]
    got = {(r.doc_id, r.paragraph): r.family for r in licences.licence_notices(documents(spark, texts)).collect()}
    assert got == {(200, 0): "apache", (201, 1): "mit", (202, 0): "unknown"}


def test_wrapped_licence_headers(spark):
    mpl = ["This Source Code Form is subject to the terms of the Mozilla Public", "License, v. 2.0. If a copy of the MPL was not distributed with this",
           "file, You can obtain one at https://mozilla.org/MPL/2.0/."]
    gpl = ["This program is free software: you can redistribute it and/or modify", "it under the terms of the GNU General Public License as published by",
           "the Free Software Foundation, either version 3 of the License, or", "(at your option) any later version."]
    texts = [prose(i, 30) for i in range(200)] + [
        "/* " + "\n * ".join(mpl) + " */\n\nint main;", "#!/bin/sh\n#\n" + "\n".join(f"# {line}" for line in gpl), prose(3, 400) + " " + " ".join(gpl) + " " + prose(4, 400),
        "Released under the MIT License.\nLicensed under the Apache License, Version 2.0"]
    got = {(r.doc_id, r.paragraph): r.family for r in licences.licence_notices(documents(spark, texts)).collect()}
    assert got == {(200, 0): "mpl", (201, 2): "gpl", (202, 0): "gpl", (203, 0): "mit", (203, 1): "apache"}


def brute_groups(texts):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


def test_sets_of_one_template_are_no_candidates():
    n, at = np.full(3000, 100), np.repeat([20, 22, 24], 1000)
    most = jaccard_join.largest_partner(n, at, 75) // 75
    assert sum(len(left) for left, _ in jaccard_join.candidates(np.zeros(3000), n, most)) == 0
    rng = np.random.default_rng(7)
    n = np.sort(rng.integers(5, 60, 200))
    at = (n * rng.random(200) / 4).astype(int)
    got = {(i, j) for left, right in jaccard_join.candidates(np.zeros(200), n, jaccard_join.largest_partner(n, at, 75) // 75) for i, j in zip(left.tolist(), right.tolist())}
    assert got == {(i, j) for j in range(200) for i in range(j) if 175 * min(n[i] - at[i], n[j] - at[j]) >= 75 * (n[i] + n[j])}


def test_near_duplicates_on_one_template_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "LIST_PART", 16)
    template, rng = " ".join(f"t{i}" for i in range(84)), random.Random(4)
    texts = [f"{template} " + " ".join(f"own{i}x{k}" for k in range(rng.choice([8, 12, 20, 20, 20]))) for i in range(150)]
    got = jaccard_join.similar_documents(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in got] == brute_groups(texts)


@pytest.mark.parametrize("most_keys, list_part", [(jaccard_join.MOST_KEYS, jaccard_join.LIST_PART), (0, 8)])
def test_near_duplicate_groups_equal_brute_force(spark, monkeypatch, most_keys, list_part):
    monkeypatch.setattr(jaccard_join, "MOST_KEYS", most_keys)
    monkeypatch.setattr(jaccard_join, "LIST_PART", list_part)
    rng, texts = random.Random(2), [*ODD]
    for base in range(6):
        words = prose(base, 120).split()
        for _ in range(12):
            copy = words[:]
            for _ in range(rng.randrange(7)):
                copy[rng.randrange(len(copy))] = f"w{rng.randrange(999)}"
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    got = jaccard_join.similar_documents(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in got] == brute_groups(texts)
    assert jaccard_join.similar_documents(empty(spark)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(50, i) for i in range(51, 70)] + [(99, 99)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**{i: 0 for i in range(21)}, **{i: 50 for i in range(50, 70)}}


def test_backoff_model_sums_to_one_and_scores_whole_texts(spark):
    texts = [prose(i, 40) for i in range(40)] + ODD
    docs = documents(spark, texts)
    scored = {r.doc_id: r for r in katz.score_texts(docs, F.col("doc_id") < 40, vocabulary_size=30, frequent_pairs=10, bucket_tokens=400).collect()}
    other = {r.doc_id: r for r in katz.score_texts(docs, F.col("doc_id") < 40, vocabulary_size=30, frequent_pairs=0, bucket_tokens=10 ** 9).collect()}
    assert len(scored) == len(texts)
    for i, text in enumerate(texts):
        assert scored[i].score == pytest.approx(other[i].score)
        assert scored[i].n_tokens == len((text or "").split()) + 1
    learned = docs.filter("doc_id < 40").select(F.lit(0).alias("key"), "text")
    counts = katz.count_words(learned)
    vocabulary = katz.read_vocabulary(counts, 40, 30)
    pairs, model = katz.fit(learned, vocabulary, 1)
    row = pairs.first()
    seen = katz._unpacked(pa.scalar(bytes(row.pairs)))
    extra = model.correction(seen, katz._unpacked(pa.scalar(bytes(row.counts))))
    size = len(vocabulary.counts)
    chance = np.tile(model.backoff[:, None] + model.unigram, 1)
    chance[seen >> katz.SHIFT, seen & ((1 << katz.SHIFT) - 1)] += extra
    assert chance.shape == (size, size) and np.allclose((10 ** chance).sum(1), 1)
    nothing = katz.score_texts(docs, F.lit(False)).collect()
    assert {r.train_tokens for r in nothing} == {0} and all(np.isfinite(r.score) for r in nothing)


def test_reworded_licence_notices(spark):
    """Wordings that the classifier did not learn from: most are found, and other uses of the same words are left alone."""
    notices_of = {
        "apache": ["Feel free to reuse the scripts, which fall under the Apache 2.0 license", "Our modules come with the Apache License, Version 2.0"],
        "mit": ["Do what you like with these tools as long as you follow the MIT License", "The whole repository comes with the MIT licence"],
        "bsd": ["Contributions are accepted on condition of the BSD 3-Clause License", "Everything in this folder carries a BSD-style license"],
        "gpl": ["Anyone may share this program as the GNU General Public License allows", "We chose the GPL for all plugins and themes"],
        "mpl": ["Our extensions are offered on the conditions of the Mozilla Public License", "Changes to this file fall under MPL 2.0"],
        "cc-by-nc": ["Photos in this article come with a Creative Commons Attribution-NonCommercial License", "Reuse of the figures is allowed by CC BY-NC 4.0"]}
    others = ["The fishing licence was renewed in spring", "Students at MIT built a quiet window", "The general public may visit the garden",
              "An Apache chief crossed the river", "She gave permission to open the table", "The market was reserved for the mayor"]
    wanted = [(f, t) for f, texts in notices_of.items() for t in texts]
    texts = [prose(i, 30) for i in range(200)] + [t for _, t in wanted] + others
    got = {r.doc_id: r.family for r in licences.licence_notices(documents(spark, texts)).collect() if r.family != "unknown"}
    right = sum(got.get(200 + i) == f for i, (f, _) in enumerate(wanted))
    assert right >= 0.8 * len(wanted) and right >= 0.9 * len(got), got


def test_licence_notices_of_an_empty_table(spark):
    assert licences.licence_notices(empty(spark)).count() == 0
