"""Gradient-boosted trees over sparse counts, such as the words of a text.

Friedman's boosting for two classes with log loss, as in ``GBTClassifier``, whose working
copy of the examples has a number for every feature, present or not. Here an
example costs only the features it has. Examples are stored once in blocks, which list the
examples of each feature and count. Each level of a tree is one pass over the blocks, which sums residuals per node,
feature and count; Spark adds up the sums of all tasks and finds each node's best split.
Only those splits, at most one per node, reach the driver. After each tree the blocks are kept
with what the trees so far say of their examples, so a pass costs the same for any number of trees.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle, keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.session import job_folder
from tickerlens.tables import num_partitions

# Ship this module's functions with the task, so Python workers need no install of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Counts from this one on are not told apart, as with 32 bins per feature.
TOP_COUNT = 31
WIDTH = TOP_COUNT + 1
# A block ends with the piece of a batch that fills one of these. It has fewer than 65,536 examples, so two bytes number them.
PIECE_ROWS = 8_192
BLOCK_ROWS, BLOCK_COUNTS = 7 * PIECE_ROWS, 4_000_000
# Residuals are summed as whole numbers of this fraction, so the trees don't depend on how examples are spread.
UNIT = 2.0 ** -24
STEP = 0.1

# ``cells`` are the feature * WIDTH + count that occur, ascending; the examples of the i-th are ``rows[starts[i]:starts[i + 1]]``.
BLOCK_SCHEMA = "labels BINARY, rows BINARY, cells BINARY, starts BINARY"
BLOCK_TYPES = {"labels": np.int8, "rows": np.uint16, "cells": np.int32, "starts": np.int32}
# With the sum of all earlier trees for each example.
SCORED_SCHEMA = f"{BLOCK_SCHEMA}, margins BINARY"
SUMS_SCHEMA = "node INT, feature INT, count INT, n BIGINT, residual BIGINT"

# A tree is a list of nodes [feature, count, left, right, value]: examples with up to ``count`` of
# ``feature`` go left. A leaf has feature -1.
Tree = list[list]


def _sparse(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, feature and count of every entry of a column of unwrapped sparse vectors."""
    features, counts = vectors.field("indices"), vectors.field("values")
    rows = np.repeat(np.arange(len(vectors), dtype=np.int32), np.diff(features.offsets.to_numpy()))
    return rows, features.flatten().to_numpy(), np.minimum(counts.flatten().to_numpy(), TOP_COUNT).astype(np.uint8)


def _by_cell(rows: np.ndarray, features: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows ordered by feature and count, the cells that occur and where the rows of each begin."""
    cells = features.astype(np.int32) * WIDTH + counts
    order = np.argsort(cells, kind="stable")
    found, starts = np.unique(cells[order], return_index=True)
    return rows[order], found, np.append(starts, len(rows))


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts, n, entries = [], 0, 0

    def block() -> pa.RecordBatch:
        labels, rows, features, counts = (np.concatenate(c) for c in zip(*parts))
        columns = zip(BLOCK_TYPES.items(), (labels, *_by_cell(rows, features, counts)))
        return pa.RecordBatch.from_arrays([pa.array([c.astype(t).tobytes()], pa.binary()) for (_, t), c in columns], [*BLOCK_TYPES])

    for batch in (batch.slice(at, PIECE_ROWS) for batch in batches for at in range(0, batch.num_rows, PIECE_ROWS)):
        rows, features, counts = _sparse(batch.column("features"))
        parts.append((batch.column("label").to_numpy(), rows + np.int32(n), features, counts))
        n, entries = n + batch.num_rows, entries + len(rows)
        if n > BLOCK_ROWS - PIECE_ROWS or entries >= BLOCK_COUNTS:
            yield block()
            parts, n, entries = [], 0, 0
    if n:
        yield block()


def _reached(tree: Tree, n: int, rows: np.ndarray, cells: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The leaf of each of ``n`` examples, whose features are given as in a block."""
    at = np.zeros(n, np.int32)
    level = [0]
    while level := [i for i in level if tree[i][0] >= 0]:
        left = np.arange(len(tree), dtype=np.int32)
        left[level] = [tree[i][2] for i in level]
        old, at = at, left[at]
        for i in level:
            feature, count, _, right, _ = tree[i]
            first, end = starts[np.searchsorted(cells, (feature * WIDTH + count + 1, (feature + 1) * WIDTH))]
            more = rows[first:end]
            at[more[old[more] == i]] = right
        level = [child for i in level for child in tree[i][2:4]]
    return at


def _margins(trees: list[Tree], n: int, rows: np.ndarray, cells: np.ndarray, starts: np.ndarray) -> np.ndarray:
    total = np.zeros(n)
    for k, tree in enumerate(trees):
        values = np.array([node[4] for node in tree])
        total += (STEP if k else 1.0) * values[_reached(tree, n, rows, cells, starts)]
    return total


def _columns(batch: pa.RecordBatch, i: int) -> list[np.ndarray]:
    """Labels, rows, cells and starts of a block."""
    return [np.frombuffer(batch.column(c)[i].as_buffer(), t) for c, t in BLOCK_TYPES.items()]


def _earlier_margins(batch: pa.RecordBatch, i: int) -> np.ndarray | None:
    return np.frombuffer(batch.column("margins")[i].as_buffer()) if "margins" in batch.schema.names else None


def _with_tree(tree: Tree, weight: float):
    """Blocks with the values of ``tree`` added to their examples' margins."""
    values = weight * np.array([node[4] for node in tree])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                labels, *features = _columns(batch, i)
                margins = values[_reached(tree, len(labels), *features)]
                if (earlier := _earlier_margins(batch, i)) is not None:
                    margins += earlier
                yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(i, 1) for c in BLOCK_TYPES), pa.array([margins.tobytes()], pa.binary())],
                                                 [*BLOCK_TYPES, "margins"])
    return run


def _level_sums(tree: Tree, nodes: list[int], n_features: int):
    """Sums over examples in ``nodes`` of ``tree``, which follows those in the blocks' margins, per node, feature and count."""
    # Examples in other nodes are summed in one more column.
    width = len(nodes) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, n_features * WIDTH, width), np.int64)
        of_nodes = np.zeros((2, width), np.int64)
        slots = np.full(len(tree), len(nodes))
        slots[nodes] = np.arange(len(nodes))
        for batch in batches:
            for i in range(batch.num_rows):
                labels, rows, cells, starts = _columns(batch, i)
                margins = _earlier_margins(batch, i)
                sign = 2.0 * labels - 1
                residual = 4 * sign / (1 + np.exp(2 * sign * margins)) if margins is not None else sign
                residual = np.rint(residual / UNIT)
                slot = slots[_reached(tree, len(sign), rows, cells, starts)]
                entry = np.repeat(np.arange(len(cells)) * width, np.diff(starts)) + slot[rows]
                for k, weights in enumerate((None, residual)):
                    of_nodes[k] += np.bincount(slot, weights, width).astype(np.int64)
                    of_cells = np.bincount(entry, None if weights is None else weights[rows], len(cells) * width)
                    sums[k, cells] += of_cells.reshape(-1, width).astype(np.int64)
        by_feature = sums.reshape(2, n_features, WIDTH, width)
        # Examples without a feature have a count of 0.
        by_feature[:, :, 0] += of_nodes[:, None] - by_feature.sum(2)
        by_feature = by_feature[..., :-1]
        feature, count, node = np.nonzero(by_feature[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.asarray(nodes, np.int32)[node]), pa.array(feature.astype(np.int32)), pa.array(count.astype(np.int32)),
             *(pa.array(s[feature, count, node]) for s in by_feature)], ["node", "feature", "count", "n", "residual"])
    return run


def _best_splits(sums: DataFrame) -> DataFrame:
    """Per node its sums and the split that lowers the squared error most; of equal ones the first feature's and count's."""
    whole = Window.partitionBy("node", "feature")
    so_far = whole.orderBy("count").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The sums are few, whatever the number of examples.
    splits = (sums.repartition(sums.sparkSession.sparkContext.defaultParallelism, "node", "feature").groupBy("node", "feature", "count").agg(F.sum("n").alias("n"), F.sum("residual").alias("r"))
              .select("node", "feature", "count", F.sum("n").over(so_far).alias("n_left"), F.sum("r").over(so_far).alias("r_left"),
                      F.sum("n").over(whole).alias("n"), F.sum("r").over(whole).alias("r")))

    def fit(r: str, n: str):
        return F.col(r).cast("double") * F.col(r) / F.col(n)

    rest = splits.withColumns({"n_right": F.col("n") - F.col("n_left"), "r_right": F.col("r") - F.col("r_left")})
    gain = F.when(F.col("n_right") > 0, fit("r_left", "n_left") + fit("r_right", "n_right") - fit("r", "n")).otherwise(0.0)
    return (rest.withColumn("gain", gain).groupBy("node")
            .agg(F.max_by(F.struct("gain", "feature", "count", "n_left", "r_left", "n_right", "r_right", "n", "r"),
                          F.struct("gain", -F.col("feature"), -F.col("count"))).alias("s")).select("node", "s.*"))


def _grow(blocks: DataFrame, depth: int, n_features: int) -> Tree:
    tree: Tree = [[-1, 0, -1, -1, 0.0]]
    level = [0]
    for _ in range(depth):
        sums = blocks.mapInArrow(_level_sums(tree, level, n_features), SUMS_SCHEMA)
        found, level = sorted(_best_splits(sums).collect()), []
        for s in found:
            tree[s.node][4] = s.r * UNIT / s.n
            # Less than what rounding leaves over is no gain.
            if s.gain * UNIT * UNIT > 1e-9:
                left = len(tree)
                tree[s.node][:4] = [s.feature, s["count"], left, left + 1]
                tree += [[-1, 0, -1, -1, s.r_left * UNIT / s.n_left], [-1, 0, -1, -1, s.r_right * UNIT / s.n_right]]
                level += [left, left + 1]
        if not level:
            break
    return tree


def tree_depth(tree: Tree, node: int = 0) -> int:
    """Splits on the longest way from ``node`` to a leaf."""
    return 0 if tree[node][0] < 0 else 1 + max(tree_depth(tree, child) for child in tree[node][2:4])


class SparseBoostedTrees(Estimator):
    """Fits ``maxIter`` trees of up to ``maxDepth`` splits to a 0/1 label and sparse vectors of whole counts."""

    def __init__(self, labelCol: str, featuresCol: str, maxIter: int, maxDepth: int):
        super().__init__()
        self.label, self.features, self.iterations, self.depth = labelCol, featuresCol, maxIter, maxDepth

    def _fit(self, dataset: DataFrame) -> SparseBoostedTreesModel:
        spark = dataset.sparkSession
        n_features = dataset.schema[self.features].metadata["ml_attr"]["num_attrs"]
        folder = job_folder(spark, "boosting_blocks")
        blocks = (dataset.select(F.col(self.label).cast("double").alias("label"), F.unwrap_udt(self.features).alias("features"))
                  .mapInArrow(_to_blocks, BLOCK_SCHEMA))
        # Every level of every tree reads the blocks, so they are dealt evenly, to as many files for each core.
        cores = spark.sparkContext.defaultParallelism
        blocks.repartition(cores * -(-(num_partitions(dataset) or 1) // cores)).write.mode("overwrite").parquet(folder)
        blocks = spark.read.schema(BLOCK_SCHEMA).parquet(folder)
        trees: list[Tree] = []
        before = None
        for k in range(self.iterations):
            trees.append(_grow(blocks, self.depth, n_features))
            # Growing a tree has read all of the blocks, so those they were made from are no longer needed.
            if before is not None:
                before.unpersist()
            if k:
                before = blocks
            if k + 1 < self.iterations:
                blocks = blocks.mapInArrow(_with_tree(trees[-1], STEP if k else 1.0), SCORED_SCHEMA).persist(StorageLevel.DISK_ONLY)
        if before is not None:
            before.unpersist()
        return SparseBoostedTreesModel(featuresCol=self.features, nFeatures=n_features, trees=trees)


class SparseBoostedTreesModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``probability`` (of both classes) and ``prediction``, 1 exactly where the probability of 1 is above one half."""

    featuresCol = Param(Params._dummy(), "featuresCol", "column of sparse counts")
    nFeatures = Param(Params._dummy(), "nFeatures", "length of the vectors")
    trees = Param(Params._dummy(), "trees", "fitted trees, each a list of nodes")

    @keyword_only
    def __init__(self, *, featuresCol: str | None = None, nFeatures: int | None = None, trees: list[Tree] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    @property
    def treeWeights(self) -> list[float]:
        return [STEP if k else 1.0 for k in range(len(self.getOrDefault(self.trees)))]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees = self.getOrDefault(self.trees)

        @F.arrow_udf("double")
        def chance(vectors: pa.Array) -> pa.Array:
            rows, features, counts = _sparse(vectors)
            return pa.array(1 / (1 + np.exp(-2 * _margins(trees, len(vectors), *_by_cell(rows, features, counts)))))

        p = F.col("_chance")
        return (dataset.withColumn("_chance", chance(F.unwrap_udt(self.getOrDefault(self.featuresCol))))
                .withColumns({"probability": array_to_vector(F.array(1 - p, p)), "prediction": (p > 0.5).cast("double")}).drop("_chance"))
