"""Short codes for vectors: one byte per part, found with few distance computations.

Vectors are cut into equal parts, and each part position has a codebook of up to 16
entries, fitted by rounds of assigning parts to their nearest entry and moving entries to
the mean of their parts. All values are integers, so results do not depend on how rows
are dealt to tasks.

Nearest entries are found by fixed pivots. The distances of every part to a few pivots
are computed once and stored beside it. In each round only the entries' distances to the
pivots are new: by the triangle inequality the difference of the two distances is a lower
bound of the distance between part and entry. Entries are tried in the order of their
bounds, and a part is done once the next bound exceeds its best distance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.llm.stage import staged

PARTS = 8
ENTRIES = 16
ROUNDS = 6
PIVOTS = 3
SCALE = 4096
#: Totals of up to so many labels are sent to all tasks; more are joined by shuffling.
LABELS_SENT = 10_000


def whole_numbers(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, values``: components times 4096 rounded down; rows with a null or non-finite one are left out."""
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.filter(F.col("embedding").isNotNull() & fine)
            .select(F.col("vec_id").cast("long"), "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("values")))


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distance of each row of ``a`` to each row of ``b``."""
    return np.stack([np.sqrt(((a - row) ** 2).sum(1)) for row in b], 1)


def far_apart(entries: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` of the entries, each the farthest from those before it."""
    chosen = [0]
    while len(chosen) < min(count, len(entries)):
        chosen.append(int(distances(entries, entries[chosen]).min(1).argmax()))
    return entries[chosen]


def nearest(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each part's nearest entry, ties to the lower index, and the squared distance."""
    from_entries = distances(entries, pivots)
    bound = np.zeros((len(parts), len(entries)))
    for p in range(len(pivots)):
        one, other = to_pivots[:, p, None], from_entries[None, :, p]
        # Less than rounding could have added.
        np.maximum(bound, np.abs(one - other) - 1e-12 * (one + other), out=bound)
    order = bound.argsort(1, kind="stable")
    best, found = np.full(len(parts), np.iinfo(np.int64).max), np.full(len(parts), len(entries))
    open_rows = np.arange(len(parts))
    for turn in range(len(entries)):
        entry = order[open_rows, turn]
        still = bound[open_rows, entry] <= np.sqrt(best[open_rows]) * (1 + 1e-12)
        open_rows, entry = open_rows[still], entry[still]
        if not len(open_rows):
            break
        away = ((parts[open_rows] - entries[entry]) ** 2).sum(1)
        better = (away < best[open_rows]) | ((away == best[open_rows]) & (entry < found[open_rows]))
        best[open_rows[better]], found[open_rows[better]] = away[better], entry[better]
    return found, best


def _matrix(column: pa.Array, *shape: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), *shape)


def _with_pivot_distances(numbers: DataFrame, pivots: np.ndarray) -> DataFrame:
    parts, _, width = pivots.shape

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _matrix(batch.column("values"), parts, width)
            away = np.stack([distances(values[:, k], pivots[k]) for k in range(parts)], 1).reshape(len(values), -1)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(away.ravel()), away.shape[1]).cast(pa.list_(pa.float64()))
            yield batch.append_column("to_pivots", lists)

    label = numbers.schema["label"].dataType.simpleString()
    return numbers.mapInArrow(measure, f"vec_id long, label {label}, values array<long>, to_pivots array<double>")


def _assigned(batch: pa.RecordBatch, books: np.ndarray, pivots: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each part position, the parts, their nearest entries and squared distances."""
    count, _, width = books.shape
    values, away = _matrix(batch.column("values"), count, width), _matrix(batch.column("to_pivots"), count, pivots.shape[1])
    for k in range(count):
        yield values[:, k], *nearest(values[:, k], away[:, k], books[k], pivots[k])


def _moved(table: DataFrame, books: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each used entry becomes the mean of its parts, rounded down."""
    count, entries, width = books.shape

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count, entries, 1 + width), np.int64)
        for batch in batches:
            for k, (parts, found, _) in enumerate(_assigned(batch, books, pivots)):
                np.add.at(total[k], found, np.c_[np.ones(len(parts), np.int64), parts])
        part, entry = np.nonzero(total[:, :, 0])
        yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(total[part, entry].tolist(), pa.list_(pa.int64()))],
                                         ["part", "entry", "sums"])

    sums = (table.select("values", "to_pivots").mapInArrow(add_up, "part int, entry int, sums array<long>").groupBy("part", "entry")
            .agg(*(F.sum(F.get("sums", F.lit(i))).alias(f"s{i}") for i in range(1 + width))))
    books = books.copy()
    for part, entry, n, *total in sums.collect():  # one row per entry of a codebook
        books[part, entry] = [t // n for t in total]
    return books


def codebook_digest(books: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def vector_codes(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """Code, error and label error of every vector, and the digest of the codebooks.

    ``vectors`` has ``vec_id, embedding, label``; other columns are not read. Returns vec_id,
    code (two hex digits per part), error (squared distance to the coded vector, in units of
    1/4096), label_error (error summed over equal labels, nulls together) and codebooks_sha256.
    Rows whose embedding is null or holds a null or non-finite component are left out; repeated rows
    are coded alike. Codebooks start as the parts of the vectors of lowest vec_id, fewer than
    ``entries`` if there are fewer vectors. All vectors must have the same length, a multiple of
    ``parts``, else a ValueError says so. Components may reach tens of thousands. No vectors give no rows.
    """
    numbers = whole_numbers(vectors)
    first = numbers.orderBy("vec_id", "values").limit(entries).collect()
    if not first:
        return numbers.select("vec_id", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"),
                              F.lit(0).cast("long").alias("label_error"), F.lit("").alias("codebooks_sha256"))
    length = len(first[0]["values"])
    if length == 0 or length % parts or numbers.filter(F.size("values") != length).limit(1).count():
        raise ValueError(f"vectors must have one length that is a multiple of {parts}")
    books = np.array([r["values"] for r in first], np.int64).reshape(len(first), parts, -1).swapaxes(0, 1).copy()
    pivots = np.stack([far_apart(book, PIVOTS) for book in books])
    table = staged(_with_pivot_distances(numbers, pivots), "vector-parts")
    for _ in range(rounds):
        books = _moved(table, books, pivots)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code, error = np.zeros((batch.num_rows, parts), np.uint8), np.zeros(batch.num_rows, np.int64)
            for k, (_, found, away) in enumerate(_assigned(batch, books, pivots)):
                code[:, k] = found
                error += away
            digits = code.tobytes().hex()
            codes = [digits[i:i + 2 * parts] for i in range(0, len(digits), 2 * parts)]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(codes, pa.string()), pa.array(error)],
                                             ["vec_id", "label", "code", "error"])

    label = table.schema["label"].dataType.simpleString()
    coded = staged(table.mapInArrow(encode, f"vec_id long, label {label}, code string, error long"), "vector-codes")
    totals = staged(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    if totals.count() <= LABELS_SENT:
        totals = F.broadcast(totals)
    return (coded.join(totals, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256")))
