"""Expected quality grade of documents by ordinal regression on hashed words.

A cumulative-link (proportional odds) model: one weight per hashed word, shared
by all grades, and ordered thresholds between neighbouring grades. The chance
that a document's grade is above g is the logistic function of its summed word
weights less threshold g. It is fitted on a bounded sample of rated documents
and applied to every document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.llm.words import Chunk, bare_words, chunks, distinct, mix64

BUCKETS = 1 << 18
#: Rated documents that the model is fitted on, at most.
MAX_RATED = 12_000
#: Words in fewer rated documents than this get no weight.
MIN_DOCUMENTS = 5
STEPS = 120
#: Bytes of a word's beginning that count as a feature, so that inflected forms share a weight.
STEM = 5


def word_buckets(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """(row, bucket) of each distinct feature of each row: words as written, without their marks, and word beginnings."""
    bare = bare_words(chunk)
    long = np.flatnonzero(bare.end - bare.start >= STEM)
    stem = np.zeros(len(long), np.uint64)
    for k in range(STEM):
        stem = stem * np.uint64(256) + (chunk.data[bare.start[long] + k] | 32)
    hashes = np.r_[chunk.hash, mix64(bare.hash), mix64(stem)] % np.uint64(BUCKETS)
    rows, buckets, _ = distinct(np.r_[chunk.row, bare.row, bare.row[long]], hashes.astype(np.int64))
    return rows, buckets


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class OrdinalModel:
    """Shared word weights and ordered thresholds."""

    def __init__(self, weights: np.ndarray, thresholds: np.ndarray) -> None:
        self.weights, self.thresholds = weights, thresholds

    def above(self, strength: np.ndarray) -> np.ndarray:
        """Chance of a grade above each threshold, one column each."""
        return _sigmoid(strength[:, None] - self.thresholds)


def fit(rows: np.ndarray, buckets: np.ndarray, grades: np.ndarray, n_grades: int, steps: int = STEPS,
        penalty: float = 0.033, rate: float = 0.1) -> OrdinalModel:
    """Maximum likelihood by Adam over all rated documents at once.

    ``penalty`` on the sum of absolute weights leaves most words without a weight,
    so that a few telling words count in long documents too. It falls with the root
    of the number of documents, as chance differences do.
    """
    penalty /= max(len(grades), 1) ** 0.5
    often = np.bincount(buckets, minlength=BUCKETS) >= MIN_DOCUMENTS
    used, n = np.flatnonzero(often), len(grades)
    kept = often[buckets]
    rows, column = rows[kept], (np.cumsum(often, dtype=np.int32) - 1)[buckets[kept]]
    words = len(used)
    share = np.bincount(grades, minlength=n_grades) / max(n, 1)
    above = np.clip(1 - np.cumsum(share)[:-1], 0.01, 0.99)
    cuts = -np.log(above / (1 - above))
    # A first threshold and the logarithms of the gaps after it: the thresholds keep their order.
    theta = np.r_[np.zeros(words), cuts[0], np.log(np.maximum(np.diff(cuts), 0.1))]
    moment, square = np.zeros_like(theta), np.zeros_like(theta)
    each = np.arange(n)
    for step in range(1, steps + 1 if n else 0):
        gaps = np.exp(theta[words + 1:])
        cuts = np.cumsum(np.r_[theta[words], gaps])
        strength = np.bincount(rows, theta[column], n)
        tail = np.c_[np.ones(n), _sigmoid(strength[:, None] - cuts), np.zeros(n)]
        slope = tail * (1 - tail)
        low, high = slope[each, grades], slope[each, grades + 1]
        chance = np.maximum(tail[each, grades] - tail[each, grades + 1], 1e-9) * n
        cut_slope = np.bincount(grades, low / chance, n_grades + 1) - np.bincount(grades + 1, high / chance, n_grades + 1)
        later = np.cumsum(cut_slope[1:-1][::-1])[::-1]
        down = np.r_[-np.bincount(column, ((low - high) / chance)[rows], words), later[0], later[1:] * gaps]
        moment = 0.9 * moment + 0.1 * down
        square = 0.99 * square + 0.01 * down ** 2
        size = rate / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-4)
        theta -= size * moment / (1 - 0.9 ** step)
        w = theta[:words]
        theta[:words] = np.sign(w) * np.maximum(np.abs(w) - size[:words] * penalty, 0)
    weights = np.zeros(BUCKETS, np.float32)
    weights[used] = theta[:words]
    return OrdinalModel(weights, np.cumsum(np.r_[theta[words], np.exp(theta[words + 1:])]))


def fit_rated(docs: DataFrame, ratings: DataFrame, n_grades: int, max_rated: int = MAX_RATED) -> OrdinalModel:
    """Fit on up to ``max_rated`` rated documents, drawn evenly by a hash of their ids.

    ``ratings`` has doc_id and grade from 0 to n_grades - 1; null grades are left
    out. Only hashed words reach the driver, never texts.
    """
    drawn = (ratings.filter(F.col("grade").isNotNull() & F.col("doc_id").isNotNull())
             .select("doc_id", F.col("grade").cast("int")).dropDuplicates(["doc_id"])
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rated))

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                rows, buckets = word_buckets(chunk)
                ends = np.searchsorted(rows, np.arange(chunk.rows + 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[chunk.first:chunk.first + chunk.rows],
                     pa.array([buckets[a:b].astype("<i4").tobytes() for a, b in zip(ends, ends[1:])], pa.binary())],
                    ["grade", "buckets"])

    sample = (docs.select("doc_id", "text").join(drawn, "doc_id").select("grade", "text")
              .mapInArrow(features, "grade int, buckets binary").collect())
    found = [np.frombuffer(r.buckets, "<i4") for r in sample]
    rows = np.repeat(np.arange(len(found), dtype=np.int32), list(map(len, found)))
    return fit(rows, np.concatenate(found) if found else np.empty(0, np.int32),
               np.array([r.grade for r in sample], np.int64), n_grades)


def graded_documents(docs: DataFrame, ratings: DataFrame, n_grades: int = 3, keep_above: int = 1,
                     min_chance: float = 0.5, max_rated: int = MAX_RATED) -> DataFrame:
    """Grade the whole ``text`` of every row by a model fitted on ``ratings`` (doc_id, grade).

    Returns doc_id, expected_grade, tail_chance (that the grade is above
    ``keep_above``) and kept (a tail_chance of ``min_chance`` or more). Null and
    empty texts have grade 0, chance 0 and are not kept. Without any rating the
    thresholds alone decide. Repeated rows are graded alike; other columns are not read.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_rated(docs, ratings, n_grades, max_rated))

    def grade(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = model.value.weights.astype(float)
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                rows, buckets = word_buckets(chunk)
                size = np.bincount(rows, minlength=chunk.rows)
                above = model.value.above(np.bincount(rows, weights[buckets], chunk.rows))
                above[size == 0] = 0
                tail = above[:, keep_above]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[chunk.first:chunk.first + chunk.rows], pa.array(above.sum(1)), pa.array(tail),
                     pa.array(tail >= min_chance)], ["doc_id", "expected_grade", "tail_chance", "kept"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(grade, "doc_id long, expected_grade double, tail_chance double, kept boolean"))
