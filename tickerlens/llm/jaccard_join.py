"""Groups of documents whose sets of word shingles are alike, found exactly.

Two documents link when their five-word shingles have a Jaccard similarity of at
least a percentage. Linked sets must share one of their rarest shingles, so only
those go into an index: lists of the sets that hold a shingle, ordered by size.

Relations between sets save most comparisons:

- Equal sets are one set.
- A linked pair is looked for in the list of its first shared shingle only. There a
  set's size and the shingle's position tell up to which size another set can link
  with it, so most pairs of a list are never formed.
- Long lists are cut into blocks by size and position. Two blocks meet in one task,
  unless these leave too little room for any overlap or both are of one group.
- A set takes over the answers of a set it is linked to: both are in one group,
  and members of one group are never compared. Of the pairs between two groups
  the likeliest are tried first, and one link joins all.

Parity bitmaps, whose differences are a lower bound on the sets' differences, rule
out most other pairs without the sets. The rest are compared shingle by shingle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.llm.components import connected_components
from tickerlens.llm.stage import staged, tidy, together
from tickerlens.llm.vectors import blocks_of, sum_of_blocks, summed
from tickerlens.llm.words import Chunk, byte_rows, chunks, distinct, mix64

WORDS = 5
PERCENT = 75
COUNTERS = 1 << 20
#: Sets of one list that are a block, about.
LIST_PART = 4096
#: Pairs of sets whose bitmaps are compared together, about.
PAIRS = 1 << 19
#: Up to so many documents are picked out by a broadcast of their keys, more by a sieve.
MOST_KEYS = 200_000
#: Bits that tell most documents without a candidate from the others.
SIEVE = 1 << 21


def shingle_sets(chunk: Chunk, words: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, shingle) of each distinct shingle; a shorter text is one shingle."""
    first, shingles = chunk.ngrams(words)
    rows, values = [chunk.row[first]], [shingles]
    count = chunk.words_per_row()
    for n in range(1, words):
        first, whole = chunk.ngrams(n)
        short = count[chunk.row[first]] == n
        rows.append(chunk.row[first[short]])
        values.append(mix64(whole[short] + np.uint64(n)))
    rows, values, _ = distinct(np.concatenate(rows), np.concatenate(values))
    return rows, values


def set_names(rows: np.ndarray, shingles: np.ndarray, n_rows: int) -> np.ndarray:
    """A 64-bit name of each row's set, equal for equal sets."""
    total = np.r_[np.uint64(0), np.cumsum(mix64(shingles + np.uint64(1)))]
    ends = np.searchsorted(rows, np.arange(n_rows + 1))
    return mix64(total[ends[1:]] - total[ends[:-1]]).view(np.int64)


def parity_bitmaps(rows: np.ndarray, shingles: np.ndarray, n_rows: int) -> list[bytes]:
    """Per row, the parity of its shingles in each of 2 to 4 times as many bits."""
    size = np.bincount(rows, minlength=n_rows)
    bits = 2 ** np.ceil(np.log2(np.maximum(2 * size, 64))).astype(np.int64)
    begin = np.r_[0, np.cumsum(bits)]
    place = begin[rows] + (shingles % bits[rows].astype(np.uint64)).astype(np.int64)
    packed = np.packbits((np.bincount(place, minlength=begin[-1]) & 1).astype(bool)).tobytes()
    return [packed[a // 8:b // 8] for a, b in zip(begin[:-1].tolist(), begin[1:].tolist())]


def least_differences(bitmaps: pa.Array, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For pairs of places in ``bitmaps``, a lower bound on how many shingles only one of the two sets has."""
    out = np.zeros(len(left), np.int64)
    if not len(left):
        return out
    offsets, data = byte_rows(bitmaps)
    size = np.diff(offsets)
    shape = size[left] * (1 << 32) + size[right]
    order = np.argsort(shape, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(shape[order])) + 1):
        n = min(size[left[part[0]]], size[right[part[0]]])
        for some in np.array_split(part, -(-len(part) * int(n) // (1 << 23)) or 1):
            # A longer bitmap folds onto a shorter one: parities add up.
            a, b = (np.bitwise_xor.reduce(data[offsets[x[some]][:, None] + np.arange(size[x[some[0]]])].reshape(len(some), -1, n), axis=1) for x in (left, right))
            out[some] = np.bitwise_count(a ^ b).sum(1, dtype=np.int64)
    return out


def most_difference(a, b, percent: int):
    """How many shingles at most only one of two linked sets of these sizes has."""
    return (100 - percent) * (a + b) // (100 + percent)


def _sketches(docs: DataFrame, words: int) -> tuple[DataFrame, np.ndarray]:
    """Name, size and bitmap of each document's set, and how many sets hold the shingles of each of a fixed number of counters."""
    of_set = "doc_id long, text_hash long, name long, n long, bitmap binary"
    schema = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("name", pa.int64()), ("n", pa.int64()), ("bitmap", pa.binary()),
                        ("block", pa.int32()), ("numbers", pa.binary())])

    def record(columns: dict[str, pa.Array]) -> pa.RecordBatch:
        rows = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(rows, f.type)) for f in schema], schema=schema)

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(COUNTERS)
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                rows, shingles = shingle_sets(chunk, words)
                held += np.bincount((shingles % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
                part = slice(chunk.first, chunk.first + chunk.rows)
                yield record({"doc_id": batch.column(0)[part], "text_hash": batch.column(2)[part],
                              "name": pa.array(set_names(rows, shingles, chunk.rows)),
                              "n": pa.array(np.bincount(rows, minlength=chunk.rows).astype(np.int64)),
                              "bitmap": pa.array(parity_bitmaps(rows, shingles, chunk.rows), pa.binary())})
        counters = blocks_of(held)
        yield record({"block": counters.column(0), "numbers": counters.column(1)})

    both = staged(docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
                  .mapInArrow(tidy(sketch), f"{of_set}, block int, numbers binary"), "set-sketches")
    counts = sum_of_blocks(both.filter("block is not null"), COUNTERS)
    return both.filter("block is null").drop("block", "numbers"), np.minimum(counts, np.iinfo(np.int32).max).astype(np.int32)


def _index(docs: DataFrame, held: np.ndarray, words: int, percent: int) -> DataFrame:
    """The rarest shingles of each distinct set: shingle, name, n and position in the set's order.

    Rarity is read from shared counters, so ties and collisions only change the order,
    which is the same for all sets; any such order finds all links.
    """
    counts = docs.sparkSession.sparkContext.broadcast(held)

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                rows, shingles = shingle_sets(chunk, words)
                names = set_names(rows, shingles, chunk.rows)
                new = np.zeros(chunk.rows, bool)
                for i, name in enumerate(names.tolist()):
                    new[i] = name not in seen
                    seen.add(name)
                rows, shingles = rows[new[rows]], shingles[new[rows]]
                order = np.lexsort((shingles, counts.value[(shingles % np.uint64(COUNTERS)).astype(np.int64)], rows))
                rows, shingles = rows[order], shingles[order]
                size = np.bincount(rows, minlength=chunk.rows)
                at = np.arange(len(rows)) - (np.cumsum(size) - size)[rows]
                n = size[rows]
                first = at <= n - (percent * n + 99) // 100
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shingles[first].view(np.int64)), pa.array(names[rows[first]]), pa.array(n[first].astype(np.int32)),
                     pa.array(at[first].astype(np.int32))], ["shingle", "name", "n", "at"])

    return docs.mapInArrow(tidy(index), "shingle long, name long, n int, at int")


def _possible(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that their bitmaps allow, with the least difference."""
    def bound(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = np.arange(batch.num_rows)
            least = least_differences(pa.concat_arrays([batch.column(2), batch.column(3)]), pairs, pairs + batch.num_rows)
            good = np.flatnonzero(least <= most_difference(batch.column(4).to_numpy(), batch.column(5).to_numpy(), percent))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(good)), batch.column(1).take(pa.array(good)), pa.array(least[good])], ["a", "b", "least"])

    one = sketches.select(F.col("name").alias("a"), F.col("bitmap").alias("left"), F.col("n").alias("n_a"))
    two = sketches.select(F.col("name").alias("b"), F.col("bitmap").alias("right"), F.col("n").alias("n_b"))
    return (pairs.join(one, "a").join(two, "b").select("a", "b", "left", "right", "n_a", "n_b")
            .mapInArrow(tidy(bound), "a long, b long, least long"))


def largest_partner(n, at, percent: int):
    """Up to which size another set can link with one of ``n`` shingles that first shares the one at place ``at``, times ``percent``."""
    return (100 + percent) * (n - at) - percent * n


def candidates(of: np.ndarray, n: np.ndarray, most: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of places of one list ``of`` whose sizes ``n`` are up to each other's ``most``. Lists follow each other, each ordered by size."""
    left, step = np.arange(len(n)), 0
    while len(left):
        step += 1
        left = left[left + step < len(n)]
        # Once the other set is too large, so are all that follow.
        left = left[(of[left] == of[left + step]) & (n[left + step] <= most[left])]
        good = left[n[left] <= most[left + step]]
        yield good, good + step


def _blocks(rows: DataFrame) -> DataFrame:
    """Rows of long lists with their block, once for each ``part``: two blocks that may hold a link, or one with itself."""
    # By size, then by the largest partner; equal ones are told apart by hash, so they can be cut as well.
    place = F.col("n") + (F.col("most") + F.pmod(F.xxhash64("name"), F.lit(1 << 20)) / (1 << 20)) / (2 * F.col("n") + 2)
    rows = rows.withColumn("in_largest", F.col("group") == F.col("largest")).withColumn("place", place)
    often = 8
    cuts = (rows.filter(F.pmod(F.xxhash64("name", "shingle"), F.lit(max(1, LIST_PART // often))) == 0)
            .groupBy("shingle", "in_largest").agg(F.array_sort(F.collect_list("place")).alias("cuts"))
            .withColumn("cuts", F.filter("cuts", lambda _, i: i % often == often - 1)))
    before = F.coalesce(F.size(F.filter("cuts", lambda c: c <= F.col("place"))), F.lit(0))
    rows = staged(rows.join(cuts, ["shingle", "in_largest"], "left")
                  .withColumn("block", (2 * F.when(F.col("cuts").isNull(), 0).otherwise(before) + F.col("in_largest").cast("int")).cast("long"))
                  .select("shingle", "name", "n", "most", "group", "block"), "list-blocks")
    one = rows.groupBy("shingle", "block").agg(F.min("n").alias("least_n"), F.max("most").alias("most"))
    two = one.select("shingle", F.col("block").alias("other"), F.col("least_n").alias("other_n"), F.col("most").alias("other_most"))
    parts = (one.join(two, "shingle").filter("block <= other and least_n <= other_most and other_n <= most and (block % 2 = 0 or other % 2 = 0)")
             .select("shingle", F.shiftleft("block", 32).bitwiseOR(F.col("other")).alias("part"), F.explode(F.array_distinct(F.array("block", "other"))).alias("block")))
    return rows.join(parts, ["shingle", "block"])


def _search_lists(lists: DataFrame, groups: DataFrame, sketches: DataFrame, percent: int, best: int, longest: int) -> DataFrame:
    """Possible pairs between different groups within the lists, of which the longest has ``longest`` sets: ``best`` for each pair of groups.

    Rows with ``more`` have no pair, but name a list that holds further ones between the same groups.
    """
    rows = (lists.join(groups, "name", "left").withColumn("group", F.coalesce("group", "name"))
            .withColumn("most", F.floor(largest_partner(F.col("n").cast("long"), F.col("at"), percent) / percent)))
    sizes = (rows.groupBy("shingle", "group").agg(F.count(F.lit(1)).alias("c")).groupBy("shingle")
             .agg(F.max_by("group", "c").alias("largest"), F.sum("c").alias("c"), F.count(F.lit(1)).alias("groups")).filter("groups > 1"))
    rows = rows.join(sizes, "shingle")
    columns = ["shingle", "part", "name", "n", "most", "group", "block"]
    none = F.lit(0).cast("long")
    dealt = rows.filter(F.col("c") <= LIST_PART).withColumns({"part": none, "block": none}).select(columns)
    if longest > LIST_PART:
        dealt = dealt.union(_blocks(rows.filter(F.col("c") > LIST_PART)).select(columns))

    def compare(t: pa.Table) -> pa.RecordBatch:
        name, n, most, group, shingle, part, block = (t[c].to_numpy().astype(np.int64) for c in ("name", "n", "most", "group", "shingle", "part", "block"))
        bitmaps = t["bitmap"].combine_chunks()
        of = np.cumsum(np.r_[False, (np.diff(shingle) != 0) | (np.diff(part) != 0)])
        two_blocks = part >> 32 != part & ((1 << 32) - 1)
        kept, unread = (np.empty(0, np.int64),) * 3, np.empty(0, np.int64)

        def nearest(pairs: list[tuple[np.ndarray, np.ndarray]]) -> None:
            """Add the pairs that their bitmaps allow, and keep the best."""
            nonlocal kept, unread
            left, right = map(np.concatenate, zip(*pairs))
            least = least_differences(bitmaps, left, right)
            good = least <= most_difference(n[left], n[right], percent)
            left, right, least = (np.r_[old, new[good]] for old, new in zip(kept, (left, right, least)))
            keys = [np.minimum(group[left], group[right]), np.maximum(group[left], group[right]), least,
                    np.minimum(name[left], name[right]), np.maximum(name[left], name[right])]
            order = np.lexsort(keys[::-1])
            differs = [np.r_[True, np.diff(k[order]) != 0][:len(order)] for k in keys]
            # Several lists may hold one pair.
            once = np.any(differs, axis=0)
            order, new = order[once], np.flatnonzero((differs[0] | differs[1])[once])
            rank = np.arange(len(order)) - np.repeat(new, np.diff(np.r_[new, len(order)]))
            unread = np.union1d(unread, shingle[left[order[rank >= best]]])
            kept = tuple(x[order[rank < best]] for x in (left, right, least))

        found, size = [], 0
        for left, right in candidates(of, n, most):
            fits = (group[left] != group[right]) & ((block[left] != block[right]) | ~two_blocks[left])
            found.append((left[fits], right[fits]))
            size += len(found[-1][0])
            if size > PAIRS:
                nearest(found)
                found, size = [], 0
        if size:
            nearest(found)
        left, right, least = kept
        a, b, blank = name[left], name[right], pa.nulls(len(unread), pa.int64())
        return pa.RecordBatch.from_arrays(
            [*(pa.concat_arrays([pa.array(c), blank]) for c in (np.minimum(a, b), np.maximum(a, b), least)),
             pa.array(np.arange(len(a) + len(unread)) >= len(a)), pa.array(np.r_[shingle[left], unread])], ["a", "b", "least", "more", "shingle"])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            shingle, part = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            # The last list may go on in the next batch.
            last = int(np.flatnonzero((shingle != shingle[-1]) | (part != part[-1]))[-1]) + 1 if (shingle != shingle[-1]).any() or (part != part[-1]).any() else 0
            if last:
                yield compare(pa.Table.from_batches([*held, batch.slice(0, last)]))
                held = []
            elif held and (held[-1].column(0)[-1].as_py(), held[-1].column(1)[-1].as_py()) != (shingle[0], part[0]):
                yield compare(pa.Table.from_batches(held))
                held = []
            held.append(batch.slice(last))
        if held:
            yield compare(pa.Table.from_batches(held))

    return (dealt.join(sketches.select("name", "bitmap"), "name").select(*columns, "bitmap").repartition("shingle", "part")
            .sortWithinPartitions("shingle", "part", "n", "name").mapInArrow(tidy(search), "a long, b long, least long, more boolean, shingle long"))


def _documents_of(names: DataFrame, docs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Texts of the documents that stand for the sets ``names``; of many sets, some other texts as well."""
    docs = docs.select(F.xxhash64("doc_id", F.xxhash64("text")).alias("key"), "text")
    keys = staged(sketches.join(names, "name", "left_semi").select(F.xxhash64("doc_id", "text_hash").alias("key")), "set-keys")
    if keys.count() <= MOST_KEYS:
        return docs.join(F.broadcast(keys), "key", "left_semi").select("text")
    # A sieve of fixed size keeps most other texts out.
    sieve = docs.sparkSession.sparkContext.broadcast(np.packbits(summed(
        keys, lambda batch: [np.bincount(batch.column(0).to_numpy() % SIEVE, minlength=SIEVE)], SIEVE) > 0))

    def sift(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column(0).to_numpy() % SIEVE
            good = (sieve.value[place >> 3] >> (7 - (place & 7)).astype(np.uint8)) & 1 == 1
            yield batch.select(["text"]).filter(pa.array(good))

    return docs.mapInArrow(tidy(sift), "text string")


def _links(pairs: DataFrame, docs: DataFrame, sketches: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose sets, compared shingle by shingle, link."""
    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(0)):
                rows, shingles = shingle_sets(chunk, words)
                ends = np.searchsorted(rows, np.arange(chunk.rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(set_names(rows, shingles, chunk.rows)),
                                                  pa.ListArray.from_arrays(pa.array(ends), pa.array(shingles.view(np.int64)))], ["name", "set"])

    needed = pairs.select(F.explode(F.array("a", "b")).alias("name")).distinct()
    # Rows that repeat a document give its set again.
    held = staged(_documents_of(needed, docs, sketches).mapInArrow(tidy(sets), "name long, set array<long>"), "shingle-sets").dropDuplicates(["name"])
    shared = F.size(F.array_intersect("left", "right"))
    return (pairs.join(held.select(F.col("name").alias("a"), F.col("set").alias("left")), "a")
            .join(held.select(F.col("name").alias("b"), F.col("set").alias("right")), "b")
            .filter(100 * shared >= percent * (F.size("left") + F.size("right") - shared)).select("a", "b"))


def similar_documents(docs: DataFrame, percent: int = PERCENT, words: int = WORDS) -> DataFrame:
    """Group the whole texts of all rows by links of at least ``percent`` Jaccard similarity.

    Returns doc_id, n_shingles and component_id, the smallest doc_id that links reach,
    its own included. A text of fewer than ``words`` words is one shingle; a null or
    blank one has none and links with nothing. Case of A-Z is ignored. Rows of equal
    text link; rows that repeat a doc_id are one document of that id, grouped by all
    their texts. Columns other than doc_id and text are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    members, held = _sketches(docs, words)
    first = F.min(F.struct("doc_id", "text_hash"))
    sketches = staged(members.filter("n > 0").groupBy("name").agg(first.alias("first"), F.first("n").alias("n"), F.first("bitmap").alias("bitmap"))
                      .select("name", "first.*", "n", "bitmap"), "distinct-sets")
    turn = Window.partitionBy("shingle").orderBy("n", "name")
    entry = F.struct("name", "n", "at")

    def may_link(other: Column) -> Column:
        room = F.least(F.col("n") - F.col("at"), other["n"] - other["at"]) + F.least(F.col("at"), other["at"])
        return ((other["name"] != F.col("name")) & (100 * F.least(F.col("n"), other["n"]) >= percent * F.greatest(F.col("n"), other["n"]))
                & (room * (100 + percent) >= percent * (F.col("n") + other["n"])))

    # Each set's next two in order of size: all pairs of short lists, and enough of long ones to join most of a
    # group. As all lists have one order, alike sets are neighbours in most of them and make few different pairs.
    lists = (_index(docs, held, words, percent).withColumn("last", F.lag("name").over(turn))
             .withColumn("next", F.lead(entry).over(turn)).withColumn("after", F.lead(entry, 2).over(turn))
             .filter("last is not null or next is not null")
             .select("shingle", "name", "n", "at", F.transform(F.filter(F.array("next", "after"), may_link), lambda x: x["name"]).alias("others")))
    lists = staged(lists, "shingle-lists")
    near = (lists.select("name", F.explode("others").alias("other"))
            .select(F.least("name", "other").alias("a"), F.greatest("name", "other").alias("b")).distinct())
    each = Window.partitionBy("a").orderBy("least", "b"), Window.partitionBy("b").orderBy("least", "a")
    near = together(staged(_possible(near, sketches, percent).withColumn("i", F.row_number().over(each[0])).withColumn("j", F.row_number().over(each[1])), "near-pairs"))
    likely = (F.col("i") <= 2) | (F.col("j") <= 2)
    links = together(staged(_links(near.filter(likely).select("a", "b"), docs, sketches, words, percent), "links"))
    waiting = near.filter(~likely).select("a", "b", "least")
    long_lists = lists.join(lists.groupBy("shingle").agg(F.count(F.lit(1)).alias("c")).filter("c > 3").drop("c"), "shingle").select("shingle", "name", "n", "at")
    long_lists = together(staged(long_lists.distinct(), "long-lists"))
    longest = long_lists.groupBy("shingle").count().agg(F.max("count")).first()[0] or 0
    best, left_out = 1, True
    while left_out:
        groups = connected_components(links).select(F.col("node").alias("name"), F.col("component").alias("group"))
        of = lambda c: groups.select(F.col("name").alias(c), F.col("group").alias(f"g_{c}"))
        found = together(staged(_search_lists(long_lists, groups, sketches, percent, best, longest), "list-pairs"))
        open_pairs = (waiting.unionByName(found.filter("not more").select("a", "b", "least")).groupBy("a", "b").agg(F.min("least").alias("least"))
                      .join(of("a"), "a", "left").join(of("b"), "b", "left")
                      .withColumn("g_a", F.coalesce("g_a", "a")).withColumn("g_b", F.coalesce("g_b", "b")).filter("g_a <> g_b"))
        between = Window.partitionBy(F.least("g_a", "g_b"), F.greatest("g_a", "g_b")).orderBy("least", "a", "b")
        open_pairs = together(staged(open_pairs.withColumn("i", F.row_number().over(between)), "open-pairs"))
        new = together(staged(_links(open_pairs.filter(F.col("i") <= best).select("a", "b"), docs, sketches, words, percent), "links"))
        # The groups so far are stars, from which the next components take fewer steps.
        links = groups.select(F.col("name").alias("a"), F.col("group").alias("b")).union(new)
        # Merging groups opens no pair: only pairs not tried yet and lists not read to the end are left.
        waiting = open_pairs.filter(F.col("i") > best).select("a", "b", "least")
        long_lists = together(staged(long_lists.join(found.filter("more").select("shingle").distinct(), "shingle", "left_semi"), "long-lists"))
        left_out = not (waiting.isEmpty() and long_lists.isEmpty())
        if new.isEmpty():
            best *= 32
    groups = connected_components(links).select(F.col("node").alias("name"), F.col("component").alias("group"))
    component = groups.join(sketches.select("name", "doc_id"), "name").groupBy("group").agg(F.min("doc_id").alias("lowest"))
    of_set = sketches.select("name", F.col("doc_id").alias("own")).join(groups, "name", "left").join(component, "group", "left")
    return (members.select("doc_id", "name", "n").join(of_set.select("name", F.coalesce("lowest", "own").alias("lowest")), "name", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("lowest")).otherwise(F.col("doc_id")).alias("component_id")))
