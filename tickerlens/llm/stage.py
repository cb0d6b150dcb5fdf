"""Steps shared by operators: tables written once and read back, rows left out by id, and memory given back."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.session import job_folder


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table in a new folder below the shared checkpoint folder."""
    path = job_folder(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Up to so many ids are sent to every task (some tens of MB); more are joined by shuffling.
IDS_SENT = 1_000_000


def without(docs: DataFrame, left_out: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is not in ``left_out``; texts are shuffled only if very many are left out."""
    ids = staged(left_out.select("doc_id").distinct(), "left-out")
    if ids.count() <= IDS_SENT:
        ids = F.broadcast(ids)
    return docs.join(ids, "doc_id", "left_anti").select(docs.columns)


#: Up to so many narrow rows are handled faster by one task than by shuffling them.
FEW_ROWS = 200_000


def together(table: DataFrame) -> DataFrame:
    """A written table of narrow rows; if it has few, as one partition, so that sums and joins of such tables shuffle nothing."""
    return table.coalesce(1) if table.count() <= FEW_ROWS else table


def tidy(step: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``step`` for ``mapInArrow``, before and after which its worker gives memory it no longer uses back to the system.

    Spark keeps workers for later tasks. What they once needed for large arrays would else
    stay with them, beside what the tasks after need.
    """
    def release() -> None:
        pa.default_memory_pool().release_unused()
        # What numpy and Python have freed stays with the C library, of which only glibc can be told to return it.
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
            trim(0)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        yield from step(batches)
        release()

    return run
