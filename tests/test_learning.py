"""Weak labels, tokens, hashed features, the split, and learning a planted signal."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pyarrow as pa

from tickerlens.operators import boosting

# Texts made up for the test, with their weak label and tokens.
LABEL_CASES = [
    ("So HAPPY today", 1, ["so", "", "today"]),
    ("happy but sad", 0, ["", "but"]),
    ("unhappy holders", 1, ["un", "holders"]),
    ("happy ambassador", 0, ["", "ambasor"]),
    ("flat market", 0, ["flat", "market"]),
    ("happy", 1, [""]),
    ("happy sad", 0, []),
    ("   ", 0, []),
    ("", 0, [""]),
]


def test_blocks_carry_the_sum_of_earlier_trees():
    rng = np.random.default_rng(2)
    words = [sorted(rng.choice(4, 2, replace=False).tolist()) for _ in range(50)]
    vectors = pa.array([{"indices": w, "values": [1.0, 2.0]} for w in words], pa.struct({"indices": pa.list_(pa.int32()), "values": pa.list_(pa.float64())}))
    blocks = list(boosting._to_blocks([pa.RecordBatch.from_arrays([pa.array(rng.integers(0, 2, 50) * 1.0), vectors], ["label", "features"])]))
    trees = [[[0, 0, 1, 2, 0.0], [-1, 0, -1, -1, 0.3], [-1, 0, -1, -1, -0.7]], [[3, 1, 1, 2, 0.0], [-1, 0, -1, -1, 0.9], [-1, 0, -1, -1, 0.2]]]
    for tree, weight in zip(trees, (1.0, boosting.STEP)):
        blocks = list(boosting._with_tree(tree, weight)(blocks))
    wanted = boosting._margins(trees, 50, *boosting._columns(blocks[0], 0)[1:])
    # The second word of an example has a count of 2, the first of 1.
    by_hand = [(-0.7 if 0 in w else 0.3) + boosting.STEP * (0.2 if w[1] == 3 else 0.9) for w in words]
    assert np.frombuffer(blocks[0].column("margins")[0].as_py()).tolist() == wanted.tolist() == by_hand


def test_blocks_take_about_two_bytes_for_each_word():
    rng = np.random.default_rng(3)
    n, words = 70_000, 20
    offsets, indices = pa.array(np.arange(n + 1, dtype=np.int32) * words), pa.array(rng.integers(0, 100, (n, words)).cumsum(1).ravel().astype(np.int32))
    vectors = pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, indices), pa.ListArray.from_arrays(offsets, pa.array(np.ones(n * words)))],
                                         ["indices", "values"])
    blocks = list(boosting._to_blocks([pa.RecordBatch.from_arrays([pa.array(np.ones(n)), vectors], ["label", "features"])]))
    columns = [boosting._columns(b, 0) for b in blocks]
    assert sum(len(c[0]) for c in columns) == n and sum(len(c[1]) for c in columns) == n * words
    assert sum(b.nbytes for b in blocks) < 3 * n * words
