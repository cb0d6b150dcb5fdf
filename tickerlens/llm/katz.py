"""Likelihood of texts under a Katz backoff model of word pairs.

The model predicts each word from the one before. Pairs seen in training get a
Good-Turing discounted share of their context; what the discounts free goes to the
words not seen after that context, in proportion to their own frequency, scaled
by a backoff weight that makes every context sum to one exactly. A text's log
probability is thus the sum of its backed-off word scores, plus a correction for
each pair that the model holds.

What is held where:

- The most frequent training words, a fixed number, are the vocabulary. Their
  counts and backoff weights go to every task.
- All other words share one class. Their own counts decide within it; they stay in a
  table and are joined to the rare words of each text.
- Pair counts grow with the corpus. They are stored in buckets by a hash of the pair,
  and the pairs of all texts go to their buckets. The most frequent pairs, a fixed
  number, go to every task instead, so no bucket gets a hot pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlens.llm.stage import staged
from tickerlens.llm.vectors import summed
from tickerlens.llm.words import Chunk, chunks, mix64

VOCABULARY = 1 << 18
FREQUENT_PAIRS = 1 << 18
#: Training tokens per bucket of pairs, about.
BUCKET_TOKENS = 2_000_000
#: Pairs that a task deals out at a time.
DEALT = 1_000_000
#: Pairs seen more often than this are not discounted.
DISCOUNTED = 5
#: Counts are ranked by level, in so many steps for each doubling.
STEPS = 64
LEVELS = 64 * STEPS
#: Ids of the class of all rarer words and of the end of a text; the end also stands before a text's first word.
RARE, END = 0, 1
SHIFT = 20


@dataclass
class Vocabulary:
    """The most frequent training words in order of hash, and totals over all training tokens."""

    words: np.ndarray
    counts: np.ndarray  # by id: RARE, END, then words
    tokens: int
    types: int

    @property
    def rare_types(self) -> int:
        return max(0, self.types - len(self.words) - 1)

    def ids(self, chunk: Chunk) -> np.ndarray:
        if not len(self.words):
            return np.full(len(chunk.hash), RARE, np.int64)
        at = np.minimum(np.searchsorted(self.words, chunk.hash), len(self.words) - 1)
        return np.where(self.words[at] == chunk.hash, at + 2, RARE)

    def unigrams(self) -> np.ndarray:
        """Chance of each id with one added to each count."""
        return (self.counts + 1) / (self.counts + 1).sum()


def _sequence(chunk: Chunk, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts laid end to end, each closed by END, and each one's row; an END stands in front."""
    ends = np.cumsum(chunk.words_per_row() + 1)
    tokens, rows = np.full(ends[-1] + 1, END), np.zeros(ends[-1] + 1, np.int64)
    places = np.arange(len(ids)) + chunk.row + 1
    tokens[places], rows[places], rows[ends] = ids, chunk.row, np.arange(chunk.rows)
    return tokens, rows


def _packed(numbers: np.ndarray) -> bytes:
    """Integers as their bytes, all lowest ones first, which compresses far better than one number after the other."""
    return np.ascontiguousarray(numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpacked(data: pa.Scalar) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data.as_buffer(), np.uint8).reshape(8, -1).T).view("<i8").ravel()


def _bucket(pairs: np.ndarray, buckets: int) -> np.ndarray:
    return (mix64(pairs.astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)


def _totals(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, of = np.unique(keys, return_inverse=True)
    return keys, np.bincount(of, counts, len(keys)).astype(np.int64)


class _Counter:
    """Counts of 64-bit keys, merged now and then to bound memory."""

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0
        self.merge_at = 2_000_000

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.parts.append(_totals(keys, counts))
        self.size += len(self.parts[-1][0])
        if self.size > self.merge_at:
            self.parts = [self.total()]
            self.size = len(self.parts[0][0])
            self.merge_at = max(2_000_000, 2 * self.size)

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        return _totals(*map(np.concatenate, zip(*self.parts))) if self.parts else (np.empty(0, np.int64),) * 2


def count_words(training: DataFrame) -> DataFrame:
    """Training words by hash with their counts."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _Counter()
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                counter.add(chunk.hash.view(np.int64), np.ones(len(chunk.hash), np.int64))
            if counter.size > 5_000_000:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, counter.total())), ["word", "c"])
                counter = _Counter()
        yield pa.RecordBatch.from_arrays(list(map(pa.array, counter.total())), ["word", "c"])

    return training.mapInArrow(count, "word long, c long").groupBy("word").agg(F.sum("c").alias("c"))


def _lowest_level(held: np.ndarray, most: int) -> int:
    """The level from which on the levels hold at most ``most`` entries."""
    return int(np.searchsorted(-np.cumsum(held[::-1])[::-1], -most))


def read_vocabulary(counts: DataFrame, texts: int, size: int) -> Vocabulary:
    """The about ``size`` most frequent words. Of the last level, the hashes of words decide.

    Numbers per level tell where to cut, so words are filtered, never sorted.
    """
    total = counts.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("v")).first()
    level = F.floor(F.log2("c") * STEPS)
    held = np.zeros(LEVELS, np.int64)
    for r in counts.groupBy(level.alias("level")).count().collect():
        held[r.level] = r["count"]
    low = _lowest_level(held, size)
    share = (size - held[low:].sum()) / held[low - 1] if low else 0
    top = counts.filter((level >= low) | ((level == low - 1) & (F.col("word") < int(share * 2.0 ** 64) - 2 ** 63))).toPandas()
    words = top["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    own = top["c"].to_numpy(np.int64)[order]
    return Vocabulary(words[order], np.r_[total.n - own.sum(), texts, own], total.n + texts, total.v + (texts > 0))


def store_pairs(training: DataFrame, vocabulary, buckets: int) -> DataFrame:
    """Distinct training pairs with their counts: one row for each bucket, pairs in order."""
    schema = "bucket int, pairs binary, counts binary"

    def record(buckets: list[int], parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(buckets, pa.int32()), *(pa.array([_packed(p[k]) for p in parts], pa.binary()) for k in (0, 1))],
                                          ["bucket", "pairs", "counts"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _Counter()
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                tokens, _ = _sequence(chunk, vocabulary.value.ids(chunk))
                counter.add((tokens[:-1] << SHIFT) | tokens[1:], np.ones(len(tokens) - 1, np.int64))
        pairs, counts = counter.total()
        of = _bucket(pairs, buckets)
        for b in np.unique(of).tolist():
            yield record([b], [(pairs[of == b], counts[of == b])])

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters: dict[int, _Counter] = {}
        for batch in batches:
            for b, pairs, counts in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                counters.setdefault(b, _Counter()).add(_unpacked(pairs), _unpacked(counts))
        for b in list(counters):
            yield record([b], [counters.pop(b).total()])

    return staged(training.mapInArrow(count, schema).repartition(buckets, "bucket").mapInArrow(merge, schema), "pair-counts")


def discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Good-Turing factor of each count up to DISCOUNTED; ``counts_of_counts[r]`` pairs were seen r times.

    Where too few pairs make a factor fall outside 0 to 1, half an occurrence is taken off instead.
    """
    n, k = counts_of_counts.astype(float), DISCOUNTED
    out = np.ones(k + 2)
    top = (k + 1) * n[k + 1] / n[1] if n[1] else 1
    for r in range(1, k + 1):
        factor = ((r + 1) * n[r + 1] / (r * n[r]) - top) / (1 - top) if n[r] and top < 1 else 0
        out[r] = factor if 0 < factor < 1 else (r - 0.5) / r
    return out


@dataclass
class Model:
    """What every task needs besides the pair counts."""

    vocabulary: Vocabulary
    discount: np.ndarray
    context: np.ndarray   # by id: occurrences as a context, and one more where no discount frees any chance
    backoff: np.ndarray   # by id: log10 of the backoff weight
    unigram: np.ndarray   # by id: log10 of the chance

    def correction(self, pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """log10 of a seen pair's chance, less what backing off would give."""
        left, right = pairs >> SHIFT, pairs & ((1 << SHIFT) - 1)
        share = self.discount[np.minimum(counts, DISCOUNTED + 1)] * counts / self.context[left]
        return np.log10(share) - self.backoff[left] - self.unigram[right]


def fit(training: DataFrame, vocabulary: Vocabulary, buckets: int) -> tuple[DataFrame, Model]:
    """The stored pair counts and the exactly normalised model over them."""
    pairs = store_pairs(training, training.sparkSession.sparkContext.broadcast(vocabulary), buckets)
    size, chance = len(vocabulary.counts), vocabulary.unigrams()

    def rows(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for p, c in zip(batch.column(1), batch.column(2)):
            yield _unpacked(p), _unpacked(c)

    often = summed(pairs, lambda batch: (np.bincount(np.minimum(c, DISCOUNTED + 2), minlength=DISCOUNTED + 3) for _, c in rows(batch)), DISCOUNTED + 3)
    factor = discounts(often)

    def contexts(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for p, c in rows(batch):
            left, right = p >> SHIFT, p & ((1 << SHIFT) - 1)
            kept = factor[np.minimum(c, DISCOUNTED + 1)] * c
            yield np.concatenate([np.bincount(left, x, size) for x in (c, kept, chance[right])])

    total, kept, seen = summed(pairs, contexts, 3 * size).reshape(3, size)
    full = 1 - seen < 1e-9  # every word was seen after this one: nothing to back off to
    context = np.where(full, np.maximum(kept, 1e-300), total + (total - kept < 1e-9))
    weight = np.where(full, 1, (1 - kept / np.maximum(context, 1e-300)) / np.maximum(1 - seen, 1e-300))
    weight[total == 0] = 1
    return pairs, Model(vocabulary, factor, context, np.log10(weight), np.log10(chance))


def _frequent(pairs: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent pairs, at most ``most``, with their counts."""
    level = lambda c: (np.log2(c) * STEPS).astype(np.int64)
    held = summed(pairs, lambda batch: (np.bincount(level(_unpacked(c)), minlength=LEVELS) for c in batch.column(2)), LEVELS)
    low = _lowest_level(held, most)

    def top(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for p, c in zip(batch.column(1), batch.column(2)):
                p, c = _unpacked(p), _unpacked(c)
                best = np.flatnonzero(level(c) >= low)
                yield pa.RecordBatch.from_arrays([pa.array(p[best]), pa.array(c[best])], ["pair", "c"])

    found = pairs.mapInArrow(top, "pair long, c long").toPandas().sort_values("pair")
    return found["pair"].to_numpy(np.int64), found["c"].to_numpy(np.int64)


def score_texts(docs: DataFrame, training: Column, vocabulary_size: int = VOCABULARY,
                frequent_pairs: int = FREQUENT_PAIRS, bucket_tokens: int = BUCKET_TOKENS) -> DataFrame:
    """Score the whole ``text`` of every row with a model learned from the rows where ``training`` holds.

    Tokens are the words, A-Z in lower case, and one end. Returns doc_id, n_tokens,
    n_known (tokens seen in training), train_tokens (all training tokens), base_score
    (log10 probability by word counts with one added) and score (by the backoff
    model). Null and empty texts are one end token. Without training rows, every word
    is equally unknown. Repeated rows each get their own result; columns that neither
    ``training`` nor the texts need are not read.
    """
    spark = docs.sparkSession
    context = spark.sparkContext
    docs = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.coalesce("text", F.lit("")).alias("text"),
                       F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(training, F.lit(False)).alias("learn"))
    keyed, learned = docs.select("key", "text"), docs.filter("learn").select("key", "text")
    counts = staged(count_words(learned), "word-counts")
    vocabulary = read_vocabulary(counts, learned.select("key").count(), vocabulary_size)
    buckets = max(1, vocabulary.tokens // bucket_tokens)
    pairs, fitted = fit(learned, vocabulary, buckets)
    model = context.broadcast(fitted)
    frequent = context.broadcast(_frequent(pairs, frequent_pairs))
    all_tokens, all_types = vocabulary.tokens, vocabulary.types

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = model.value
        known_pairs, known_counts = frequent.value
        extra = m.correction(known_pairs, known_counts)
        own = np.log10((m.vocabulary.counts + 1) / (all_tokens + all_types + 1))
        own[RARE] = 0
        seen = m.vocabulary.counts > 0
        seen[RARE] = False
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                tokens, rows = _sequence(chunk, m.vocabulary.ids(chunk))
                left, right, rows = tokens[:-1], tokens[1:], rows[1:]
                value = m.backoff[left] + m.unigram[right]
                if len(known_pairs):
                    pair = (left << SHIFT) | right
                    at = np.minimum(np.searchsorted(known_pairs, pair), len(known_pairs) - 1)
                    value += np.where(known_pairs[at] == pair, extra[at], 0)
                part = slice(chunk.first, chunk.first + chunk.rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part], batch.column(2)[part], pa.array(np.bincount(rows, minlength=chunk.rows)),
                     pa.array(np.bincount(rows, seen[right], chunk.rows).astype(np.int64)),
                     pa.array(np.bincount(rows, own[right], chunk.rows)), pa.array(np.bincount(rows, value, chunk.rows))],
                    ["key", "doc_id", "n_tokens", "n_known", "base_score", "score"])

    def rare_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                rare = model.value.vocabulary.ids(chunk) == RARE
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(chunk.row[rare] + chunk.first)),
                                                  pa.array(chunk.hash[rare].view(np.int64))], ["key", "word"])

    schema = "bucket int, kind int, pairs binary, numbers binary, keys binary, deal long"

    def dealt(keys: np.ndarray, pair: np.ndarray, row: np.ndarray) -> Iterator[pa.RecordBatch]:
        of, first = _bucket(pair, buckets), row[0]
        order = np.lexsort((pair, of))
        pair, row, of = pair[order], row[order], of[order]
        for b in np.unique(of).tolist():
            low, high = np.searchsorted(of, [b, b + 1])
            used, number = np.unique(row[low:high], return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([b], pa.int32()), pa.array([1], pa.int32()), pa.array([_packed(np.diff(pair[low:high], prepend=0))], pa.binary()),
                 pa.array([_packed(number)], pa.binary()), pa.array([keys[used].tobytes()], pa.binary()), pa.array([keys[first]], pa.int64())],
                ["bucket", "kind", "pairs", "numbers", "keys", "deal"])

    def rare_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_pairs, _ = frequent.value
        for batch in batches:
            keys, pair, row, size = batch.column(0).to_numpy(), [], [], 0
            for chunk in chunks(batch.column(1)):
                tokens, rows = _sequence(chunk, model.value.vocabulary.ids(chunk))
                p, rows = (tokens[:-1] << SHIFT) | tokens[1:], rows[1:] + chunk.first
                if len(known_pairs):
                    new = known_pairs[np.minimum(np.searchsorted(known_pairs, p), len(known_pairs) - 1)] != p
                    p, rows = p[new], rows[new]
                pair.append(p)
                row.append(rows)
                size += len(p)
                if size > DEALT:
                    yield from dealt(keys, np.concatenate(pair), np.concatenate(row))
                    pair, row, size = [], [], 0
            if size:
                yield from dealt(keys, np.concatenate(pair), np.concatenate(row))

    def correct(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, pairs, extra = None, np.empty(0, np.int64), np.empty(0)
        for batch in batches:
            for b, kind, p, numbers, keys, deal in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), *batch.columns[2:]):
                if kind == 0:
                    bucket, pairs = b, _unpacked(p)
                    extra = model.value.correction(pairs, _unpacked(numbers))
                elif b == bucket and len(pairs):
                    asked = np.cumsum(_unpacked(p))
                    at = np.minimum(np.searchsorted(pairs, asked), len(pairs) - 1)
                    value = np.bincount(_unpacked(numbers), np.where(pairs[at] == asked, extra[at], 0))
                    yield pa.RecordBatch.from_arrays([pa.array([deal.as_py()], pa.int64()), pa.array([keys.as_py()], pa.binary()),
                                                      pa.array([value.tobytes()], pa.binary())], ["deal", "keys", "more"])

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each text's sum over all buckets; the texts of one deal come back together."""
        def total() -> pa.RecordBatch:
            keys, of = np.unique(np.concatenate([k for k, _ in held]), return_inverse=True)
            return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.bincount(of, np.concatenate([v for _, v in held]), len(keys)))], ["key", "more"])

        held, current = [], None
        for batch in batches:
            for deal, keys, value in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                if held and deal != current:
                    yield total()
                    held = []
                current = deal
                held.append((np.frombuffer(keys.as_buffer(), np.int64), np.frombuffer(value.as_buffer())))
        if held:
            yield total()

    stored = pairs.select("bucket", F.lit(0).alias("kind"), "pairs", F.col("counts").alias("numbers"), F.lit(b"").alias("keys"), F.lit(0).cast("long").alias("deal"))
    corrections = (stored.unionByName(keyed.mapInArrow(rare_pairs, schema)).repartition(buckets, "bucket").sortWithinPartitions("bucket", "kind")
                   .mapInArrow(correct, "deal long, keys binary, more binary")
                   .repartition("deal").sortWithinPartitions("deal").mapInArrow(gather, "key long, more double").groupBy("key").agg(F.sum("more").alias("more")))
    c = F.coalesce(F.col("c"), F.lit(0))
    rare = (keyed.mapInArrow(rare_words, "key long, word long").groupBy("key", "word").agg(F.count(F.lit(1)).alias("times"))
            .join(counts, "word", "left").groupBy("key")
            .agg(F.sum(F.when(c > 0, F.col("times")).otherwise(0)).alias("rare_known"),
                 F.sum(F.col("times") * F.log10((c + 1) / F.lit(float(all_tokens + all_types + 1)))).alias("rare_base"),
                 F.sum(F.col("times") * F.log10((c + 1) / F.lit(float(vocabulary.counts[RARE] + vocabulary.rare_types + 1)))).alias("rare_score")))
    # Rows equal in id and text share a key: their sums are divided among them.
    texts = (docs.select("key", "text", "doc_id").mapInArrow(score, "key long, doc_id long, n_tokens long, n_known long, base_score double, score double")
             .groupBy("key").agg(F.count(F.lit(1)).alias("rows"), *(F.first(x).alias(x) for x in ("doc_id", "n_tokens", "n_known", "base_score", "score"))))
    part = lambda x: F.coalesce(F.col(x) / F.col("rows"), F.lit(0.0))
    return (texts.join(rare, "key", "left").join(corrections, "key", "left")
            .withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))))
            .select("doc_id", "n_tokens", (F.col("n_known") + part("rare_known").cast("long")).alias("n_known"),
                    F.lit(all_tokens).cast("long").alias("train_tokens"), (F.col("base_score") + part("rare_base")).alias("base_score"),
                    (F.col("score") + part("rare_score") + part("more")).alias("score")))
