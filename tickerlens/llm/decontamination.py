"""Finding benchmark items inside training documents, edited copies included.

Word n-grams of the items are looked up in every document, and each one found is a
seed, so any few unedited words of an item in a row lead to its copy. Most seeds
are common phrases: around them the document holds too few of the item's words,
in whatever order, for any alignment to reach the least score. Around the others
the item and the document are aligned by Smith-Waterman over words, which
tolerates replaced, added and dropped words.

Items are the query set. They are taken in blocks of bounded size, so what is
broadcast does not grow with them. Documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.llm.stage import tidy
from tickerlens.llm.words import Chunk, bare_words, chunks

SEED_WORDS = 4
#: Share of an item's words that must align, edits subtracted.
MIN_SCORE = 0.5
MISMATCH, GAP = 0.5, 0.5
BLOCK_CHARS = 20_000_000
SIEVE = 1 << 22
#: Pairs of a seed and an item that are looked at together, about, and words of items.
SEEDS, WORDS = 1_000_000, 40_000


@dataclass
class Items:
    """A block of items: their words laid end to end and their n-grams in order of hash."""

    ids: list
    words: np.ndarray
    begin: np.ndarray   # first word of each item, and the end
    grams: np.ndarray   # distinct n-grams in order
    places: np.ndarray  # n-gram of each place of an item that begins one, in order
    at: np.ndarray      # word of each such place
    item: np.ndarray    # item of each such place

    def sieve(self) -> np.ndarray:
        """Bits by which most n-grams of documents are ruled out."""
        bits = np.zeros(SIEVE, bool)
        bits[self.grams % np.uint64(SIEVE)] = True
        return bits


def read_items(ids: list, texts: list[str | None]) -> Items:
    chunk = bare_words(next(chunks(pa.array(texts, pa.string()), limit=1 << 60)))
    first, grams = chunk.ngrams(SEED_WORDS)
    known, places = np.unique(grams, return_inverse=True)
    order = np.argsort(places, kind="stable")
    first = first[order]
    return Items(ids, chunk.hash, np.searchsorted(chunk.row, np.arange(len(ids) + 1)), known, places[order], first, chunk.row[first])


def find(grams: np.ndarray, known: np.ndarray, sieve: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``grams`` are in the ordered ``known``, and where there."""
    maybe = np.flatnonzero(sieve[grams % np.uint64(SIEVE)])
    place = np.minimum(np.searchsorted(known, grams[maybe]), len(known) - 1)
    hit = known[place] == grams[maybe]
    return maybe[hit], place[hit]


def shared_words(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many words of each row of ``left`` the same row of ``right`` holds too, in any order; at times more. 0 stands for no word."""
    row, bits = np.arange(len(left), dtype=np.uint64)[:, None] << np.uint64(40), np.uint64((1 << 40) - 1)
    left, right = (np.sort((row | (words & bits))[words != 0]) for words in (left, right))
    # The second of two equal words needs a second one on the other side, and so on.
    at = np.searchsorted(right, left) + np.arange(len(left)) - np.searchsorted(left, left)
    both = np.r_[right, np.uint64(0)][np.minimum(at, len(right))] == left
    return np.bincount((left[both & (at < len(right))] >> np.uint64(40)).astype(np.int64), minlength=len(row))


def align(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment of each row of ``left`` with the same row of ``right``, and where it ends in ``right``.

    Equal words count 1, unequal ones and gaps are subtracted. 0 stands for no word.
    """
    column = GAP * np.arange(right.shape[1], dtype=np.float32)
    before = np.zeros((len(left), right.shape[1] + 1), np.float32)
    best, end = np.zeros(len(left), np.float32), np.zeros(len(left), np.int64)
    rows = np.arange(len(left))
    for i in range(left.shape[1]):
        word = left[:, i:i + 1]
        step = np.where((right == word) & (word != 0), np.float32(1), np.float32(-MISMATCH))
        score = np.maximum(np.maximum(before[:, :-1] + step, before[:, 1:] - GAP), 0)
        # A gap in the left text: the best earlier column, less the way from there.
        score = np.maximum.accumulate(score + column, axis=1) - column
        score[left[:, i] == 0] = 0
        at = score.argmax(1)
        better = score[rows, at] > best
        best[better], end[better] = score[rows, at][better], at[better]
        before[:, 1:] = score
    return best, end


def copies_in(chunk: Chunk, items: Items, sieve: np.ndarray, min_score: float) -> tuple[np.ndarray, ...]:
    """(row, item, score, last word) of each item found in each row."""
    first, grams = chunk.ngrams(SEED_WORDS)
    hit, place = find(grams, items.grams, sieve)
    # An n-gram may stand in several items: one seed for each.
    low = np.searchsorted(items.places, place, "left")
    many = np.searchsorted(items.places, place, "right") - low
    row_begin = np.searchsorted(chunk.row, np.arange(chunk.rows + 1))
    words, item_words = np.r_[chunk.hash, np.uint64(0)], np.r_[items.words, np.uint64(0)]
    found = []
    for some in np.split(np.arange(len(hit)), np.flatnonzero(np.diff(np.cumsum(many) // SEEDS)) + 1):
        count = many[some]
        seed = np.repeat(low[some], count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        at, item = np.repeat(first[hit[some]], count), items.item[seed]
        size = items.begin[item + 1] - items.begin[item]
        origin, row = at - (items.at[seed] - items.begin[item]), chunk.row[at]
        # Seeds of one copy lie on nearly one diagonal: one comparison for each half item's length.
        band = np.floor_divide(origin, np.maximum(size // 2, 4))
        order = np.lexsort((band, item, row))
        new = np.ones(len(order), bool)
        new[1:] = np.any([np.diff(x[order]) != 0 for x in (row, item, band)], axis=0)
        one = order[new]

        def sides(part: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """Words of the items and of the documents around the seeds, and where the latter stand."""
            m, longest = size[part], int(size[part].max())
            left = items.begin[item[part]][:, None] + np.arange(longest)
            slack = m // 2 + 4
            right = (origin[part] - slack)[:, None] + np.arange(int((m + 2 * slack).max()))
            inside = (right >= row_begin[row[part]][:, None]) & (right < row_begin[row[part] + 1][:, None])
            return (item_words[np.where(np.arange(longest) < m[:, None], left, len(items.words))],
                    words[np.where(inside, right, len(chunk.hash))], right)

        def parts(seeds: np.ndarray) -> Iterator[np.ndarray]:
            seeds = seeds[np.argsort(size[seeds], kind="stable")]
            return (p for p in np.array_split(seeds, max(1, -(-int(size[seeds].sum()) // WORDS))) if len(p))

        likely = [part[shared_words(*sides(part)[:2]) >= min_score * size[part]] for part in parts(one)]
        for part in parts(np.concatenate(likely)) if likely else ():
            left, right, where = sides(part)
            score, end = align(left, right)
            score = score / size[part]
            good = score >= min_score
            found.append((row[part][good], item[part][good], score[good], (where[np.arange(len(part)), end] - row_begin[row[part]])[good]))
    if not found:
        return (np.empty(0, np.int64),) * 4
    row, item, score, last = map(np.concatenate, zip(*found))
    order = np.lexsort((last, -score, item, row))
    row, item, score, last = row[order], item[order], score[order], last[order]
    new = np.r_[True, (row[1:] != row[:-1]) | (item[1:] != item[:-1])][:len(row)]
    return row[new], item[new], score[new], last[new]


def _copies_of(docs: DataFrame, items: Items, min_score: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        sieve = items.sieve()
        for batch in batches:
            ids = batch.column(0)
            for chunk in chunks(batch.column(1)):
                row, item, score, last = copies_in(bare_words(chunk), items, sieve, min_score)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(row + chunk.first)), pa.array([items.ids[i] for i in item], pa.int64()),
                     pa.array(score.astype(float)), pa.array(last.astype(np.int64))], ["doc_id", "item_id", "score", "last_word"])

    return docs.mapInArrow(tidy(search), "doc_id long, item_id long, score double, last_word long")


def benchmark_copies(docs: DataFrame, items: DataFrame, min_score: float = MIN_SCORE,
                     block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Find the items (item_id, text) that the whole ``text`` of any document holds.

    Returns one row per document and item found: doc_id, item_id, score (aligned
    words less edits, as a share of the item's words; ``min_score`` or more) and
    last_word (number of the document's word where the best copy ends, from 0).
    Clean documents have no row. Case and punctuation are ignored. Items of fewer
    than four words, or null, are never found; nor are null or empty documents.
    Equal items are each reported, repeated documents too. Without items the
    result is empty. Other columns are not read.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    items = items.select(F.col("item_id").cast("long"), "text").filter("item_id is not null and text is not null")
    blocks = max(1, -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars))
    found = spark.createDataFrame([], "doc_id long, item_id long, score double, last_word long")
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        read = read_items([r.item_id for r in rows], [r.text for r in rows]) if rows else None
        if read and len(read.grams):
            found = found.union(_copies_of(docs, read, min_score)) if blocks > 1 else _copies_of(docs, read, min_score)
    return found
