"""Ranked search over bit-sliced Bloom signatures.

The index holds documents in blocks of similar size. Each document has a Bloom filter of its
terms, and a second one of the terms that it holds repeatedly. A block stores the filters in
slices: one row of bits per filter position, one bit per document. The documents that may hold
a term are then the intersection of a few rows, which never misses one but may add some.

A query sums its terms' weights over these rows. With the most that one occurrence, or the
document's most frequent term, can count, that gives an upper bound of each document's score.
Only documents whose bound reaches the lowest score still in the result are scored, exactly, from
the term counts stored beside the slices. So the result is that of scoring every document.

Scores are integers: a term's weight falls with the documents that hold it, and its
occurrences count less and less, and less in longer documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.llm.stage import staged
from tickerlens.llm.vectors import summed
from tickerlens.llm.words import chunks, distinct, mix64

#: Filter positions set by each term, and positions per distinct term, at least.
HASHES = 4
POSITIONS = 8
#: Characters of query texts that one search over the index answers; more take several searches.
QUERY_CHARS = 4_000_000
#: Queries whose terms are looked up in a block together.
QUERIES_AT_ONCE = 64
#: Stands for a document without an id, which counts in the statistics but is never returned.
NO_ID = np.iinfo(np.int64).min

INDEX_SCHEMA = ("doc_ids binary, terms binary, most binary, positions int, present binary, repeated binary, "
                "first binary, hashes binary, counts binary")


def filter_positions(hashes: np.ndarray, positions: int) -> np.ndarray:
    """Rows of each term in a filter of ``positions`` rows, a power of two: one column per hash function."""
    return np.stack([mix64(hashes + np.uint64(k + 1)) & np.uint64(positions - 1) for k in range(HASHES)], 1).astype(np.int64)


def _slices(doc: np.ndarray, hashes: np.ndarray, docs: int, positions: int) -> np.ndarray:
    bits = np.zeros((positions, docs), bool)
    bits[filter_positions(hashes, positions), doc[:, None]] = True
    return np.packbits(bits, axis=1)


def index_documents(docs: DataFrame) -> DataFrame:
    """Blocks of documents with their signatures and term counts, for ``search``.

    ``docs`` has ``doc_id, text``. A term is a run of letters and digits of ASCII and any other
    characters, in the case of A-Z alike. A null text has no terms.
    """
    names = [c.split()[0] for c in INDEX_SCHEMA.split(", ")]

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").fill_null(NO_ID).to_numpy()
            for chunk in chunks(batch.column("text"), marks=False):
                doc, hashes, counts = distinct(chunk.row, chunk.hash)
                terms, different = chunk.words_per_row(), np.bincount(doc, minlength=chunk.rows)
                most = np.zeros(chunk.rows, np.int64)
                np.maximum.at(most, doc, counts)
                size = np.ceil(np.log2(np.maximum(different, 8))).astype(int)
                rows = []
                for s in np.unique(size[different > 0]):
                    members = np.flatnonzero((size == s) & (different > 0))
                    place = np.full(chunk.rows, -1)
                    place[members] = np.arange(len(members))
                    own = place[doc] >= 0
                    d, h, c = place[doc[own]], hashes[own], counts[own]
                    positions = POSITIONS << int(s)
                    rows.append((ids[chunk.first + members].tobytes(), terms[members].astype(np.int64).tobytes(), most[members].tobytes(), positions,
                                 _slices(d, h, len(members), positions).tobytes(), _slices(d[c > 1], h[c > 1], len(members), positions).tobytes(),
                                 np.r_[0, np.cumsum(different[members])].astype(np.int64).tobytes(), h.tobytes(), c.astype(np.uint32).tobytes()))
                if rows:
                    columns = [pa.array(c, pa.int32() if n == "positions" else pa.binary()) for n, c in zip(names, zip(*rows))]
                    yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, INDEX_SCHEMA)


@dataclass
class Queries:
    """Some queries: the distinct terms of all in order, and each query's terms among them."""

    ids: list[int]
    hashes: np.ndarray
    terms: list[np.ndarray]
    weights: np.ndarray | None = None


def _queries(items: list[tuple[int, str]]) -> Queries:
    per_item = [np.empty(0, np.uint64)] * len(items)
    for chunk in chunks(pa.array([text for _, text in items], pa.string()), marks=False):
        row, hashes, _ = distinct(chunk.row, chunk.hash)
        for r in np.unique(row):
            per_item[chunk.first + r] = hashes[row == r]
    every = np.unique(np.concatenate([*per_item, np.empty(0, np.uint64)]))
    return Queries([i for i, _ in items], every, [np.searchsorted(every, h) for h in per_item])


def _found(values: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``values`` are in the sorted array ``among``, and where."""
    at = np.minimum(np.searchsorted(among, values), len(among) - 1)
    which = np.flatnonzero(among[at] == values)
    return which, at[which]


def _statistics(index: DataFrame, hashes: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with terms, all their terms with repeats, and the documents that hold each of ``hashes``."""
    shared = index.sparkSession.sparkContext.broadcast(hashes)

    def measure(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for row in range(batch.num_rows):
            terms = np.frombuffer(batch.column("terms")[row].as_buffer(), np.int64)
            _, at = _found(np.frombuffer(batch.column("hashes")[row].as_buffer(), np.uint64), shared.value)
            yield np.r_[len(terms), terms.sum(), np.bincount(at, minlength=len(shared.value))]

    total = summed(index.select("terms", "hashes"), measure, 2 + len(hashes))
    return int(total[0]), int(total[1]), total[2:].astype(np.int64)


def occurrence_value(times: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What a term's occurrences count in a document of a given length measure; grows with ``times``, to a million at most."""
    return 1_000_000_000 * times // (1000 * times + 8 * length)


class Block:
    """One row of the index."""

    def __init__(self, batch: pa.RecordBatch, row: int, docs: int, total: int):
        read = lambda name, kind: np.frombuffer(batch.column(name)[row].as_buffer(), kind)
        self.ids = read("doc_ids", np.int64)
        # A tenth of the length measure is fixed, the rest is the length against the mean.
        self.length = 10 + 90 * read("terms", np.int64) * docs // total
        self.once, self.most = occurrence_value(np.int64(1), self.length), occurrence_value(read("most", np.int64), self.length)
        self.positions = batch.column("positions")[row].as_py()
        self.present, self.repeated = (read(n, np.uint8).reshape(self.positions, -1) for n in ("present", "repeated"))
        self.first, self.hashes, self.counts = read("first", np.int64), read("hashes", np.uint64), read("counts", np.uint32)

    def may_hold(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Term by document: 1 where the document may hold the term, and where it may do so repeatedly."""
        at = filter_positions(hashes, self.positions)
        return tuple(np.unpackbits(np.bitwise_and.reduce(bits[at], axis=1), axis=1, count=len(self.ids)).astype(np.float32)
                     for bits in (self.present, self.repeated))

    def term_counts(self, docs: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Exact occurrences of each of ``hashes`` in each of ``docs``."""
        size = self.first[docs + 1] - self.first[docs]
        row = np.repeat(np.arange(len(docs)), size)
        entry = np.repeat(self.first[docs] - np.cumsum(size) + size, size) + np.arange(len(row))
        which, at = _found(self.hashes[entry], hashes)
        out = np.zeros((len(docs), len(hashes)), np.int64)
        out[row[which], at] = self.counts[entry[which]]
        return out


class Best:
    """The ``k`` best documents of one query so far."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.empty(0, np.int64), np.empty(0, np.int64)

    @property
    def least(self) -> int:
        """The score below which a document cannot enter."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.r_[self.scores, scores[scores > 0]], np.r_[self.ids, ids[scores > 0]]
        order = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[order], ids[order]


def _search_block(block: Block, queries: Queries, best: list[Best]) -> None:
    present, repeated = block.may_hold(queries.hashes)
    weights = queries.weights.astype(np.float32)
    more = (block.most - block.once).astype(np.float32)
    bounds = np.zeros((len(best), len(block.ids)), np.float32)
    for i, terms in enumerate(queries.terms):
        # Single precision, raised by more than its rounding can take away.
        bounds[i] = (weights[terms] @ present[terms] * block.once + weights[terms] @ repeated[terms] * more) * (1 + 1e-6 + 2e-7 * len(terms))
    bounds[:, block.ids == NO_ID] = 0

    def rescore(wanted: np.ndarray) -> None:
        docs = np.flatnonzero(wanted.any(0))
        if not len(docs):
            return
        counts = block.term_counts(docs, queries.hashes)
        for i in np.flatnonzero(wanted.any(1)):
            rows = np.flatnonzero(wanted[i, docs])
            terms = queries.terms[i]
            scores = occurrence_value(counts[np.ix_(rows, terms)], block.length[docs[rows], None]) @ queries.weights[terms]
            best[i].add(scores, block.ids[docs[rows]])

    # Queries without a full result first take the documents of highest bounds, which then exclude others.
    early = np.zeros(bounds.shape, bool)
    for i, found in enumerate(best):
        if len(found.scores) < found.k:
            early[i, np.argsort(-bounds[i], kind="stable")[:found.k]] = True
    early &= bounds > 0
    rescore(early)
    rescore((bounds >= np.array([[b.least] for b in best], np.float32) * np.float32(1 - 1e-6)) & (bounds > 0) & ~early)


def _search(index: DataFrame, items: list[tuple[int, str]], k: int) -> DataFrame:
    """The best documents of each item in each task."""
    groups = [_queries(items[i:i + QUERIES_AT_ONCE]) for i in range(0, len(items), QUERIES_AT_ONCE)]
    hashes = np.unique(np.concatenate([g.hashes for g in groups]))
    docs, total, holding = _statistics(index, hashes) if len(hashes) else (0, 0, hashes)
    for g in groups:
        df = holding[np.searchsorted(hashes, g.hashes)]
        g.weights = np.floor(1000 * np.log((2 * docs + 2) / (2 * df + 1))).astype(np.int64)
        # Terms that no document holds would only cost time.
        g.terms = [t[df[t] > 0] for t in g.terms]
    shared = index.sparkSession.sparkContext.broadcast(groups)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [[Best(k) for _ in g.ids] for g in shared.value]
        for batch in batches:
            for row in range(batch.num_rows):
                block = Block(batch, row, docs, total)
                for queries, found in zip(shared.value, best):
                    _search_block(block, queries, found)
        rows = [(n, item, doc, score) for n, (item, b) in enumerate((i, b) for g, found in zip(shared.value, best) for i, b in zip(g.ids, found))
                for doc, score in zip(b.ids.tolist(), b.scores.tolist())]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 4)], ["query", "item_id", "doc_id", "score"])

    return index.mapInArrow(search, "query long, item_id long, doc_id long, score long").withColumn("task", F.spark_partition_id())


def search(index: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of ``index`` for each row of ``items`` (``item_id, text``).

    Returns item_id, rank (from 1), doc_id and score: documents with a score above 0, equal scores by
    ascending doc_id. An item without terms, or whose terms no document holds, has no rows. Rows of
    ``items`` with the same item_id are searched one by one. A repeated document ranks once per row.
    """
    spark = index.sparkSession
    found, waiting, chars = [], [], 0
    # Items pass through the driver in portions of bounded size.
    for row in items.filter("text is not null").select(F.col("item_id").cast("long"), "text").toLocalIterator():
        waiting.append((row[0], row[1]))
        chars += len(row[1])
        if chars >= QUERY_CHARS:
            found.append(_search(index, waiting, k))
            waiting, chars = [], 0
    if waiting:
        found.append(_search(index, waiting, k))
    if not found:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    results = []
    for rows in found:
        rows = staged(rows, "search-results")
        order = [F.col("score").desc(), F.col("doc_id")]
        # First among some of the tasks, so that no item's rows of very many tasks meet at once.
        some = Window.partitionBy("query", F.col("task") % 64).orderBy(*order)
        every = Window.partitionBy("query").orderBy(*order)
        results.append(rows.withColumn("rank", F.row_number().over(some)).filter(F.col("rank") <= k)
                       .withColumn("rank", F.row_number().over(every)).filter(F.col("rank") <= k)
                       .select("item_id", F.col("rank").cast("int"), "doc_id", "score"))
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """Index ``docs`` and search them for every item; see ``search``."""
    return search(staged(index_documents(docs), "search-index"), items, k)
