"""Isolation forest, based on Liu, Ting and Zhou, "Isolation Forest" (ICDM 2008).

Anomalies take fewer random splits to isolate than normal events. Each tree is trained on a small
sample by design, so Spark samples from the full input and fits one tree per group. The model size
depends only on its hyperparameters (a few megabytes), and it is serialized with the scoring tasks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    lit,
    pandas_udf,
    percentile_approx,
    sequence,
    struct,
)

from logsieve.models.encoding import INPUTS, NUMERIC_INPUTS
from logsieve.operators.features import SEED, deterministic_uniform
from logsieve.schemas import to_ddl
from logsieve.sources.table import Table

# Number of trees, sample size per tree, and fraction of events to flag as outliers.
TREES = 100
SAMPLE_SIZE = 256
CONTAMINATION = 0.05

_NODE_FIELDS = {
    "column": "array<bigint>",
    "low": "array<double>",
    "high": "array<double>",
    "depth": "array<double>",
}
_TREE_FIELDS = {"tree": "int"} | _NODE_FIELDS

# Leaves per bitmask word, and rows per scoring chunk (sized so the bitmasks fit in the CPU cache).
_WORD_BITS = 64
_CHUNK_ROWS = 512


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees, one per row of each array, with the children of node n at 2n and 2n+1.

    An event goes right when ``low <= value < high`` for the node's input ``column``. A numeric
    split has no upper bound; a split on a one-hot column matches a single category index. Padding
    nodes below a leaf always route left. ``depth`` holds the path lengths at the last level,
    normalized by the average path length.
    """

    column: np.ndarray
    low: np.ndarray
    high: np.ndarray
    depth: np.ndarray

    @classmethod
    def fit(
        cls,
        indexed_df: DataFrame,
        trees: int = TREES,
        sample_size: int = SAMPLE_SIZE,
        seed: int = SEED,
    ) -> "IsolationForest":
        """Fit a forest on events with numeric feature and category index columns."""
        max_depth = math.ceil(math.log2(sample_size))

        def fit_tree(candidates_pdf: pd.DataFrame) -> pd.DataFrame:
            tree_id = int(candidates_pdf["tree"].iloc[0])
            sample = candidates_pdf.nsmallest(sample_size, "draw")[
                list(INPUTS)
            ].to_numpy(float)
            node_arrays = _grow_tree(
                sample, max_depth, np.random.default_rng([seed, tree_id])
            )
            return pd.DataFrame([(tree_id, *node_arrays)], columns=list(_TREE_FIELDS))

        # Oversample by about 2x per tree, from a shared pool large enough for all trees.
        row_count = max(indexed_df.count(), 1)
        candidates_per_tree = 2 * max(sample_size, 64)
        pool_size = min(row_count, trees * candidates_per_tree)
        pool_df = indexed_df.where(
            deterministic_uniform("event_id", seed=seed) < pool_size / row_count
        )
        candidates_df = (
            pool_df.withColumn("tree", explode(sequence(lit(0), lit(trees - 1))))
            .select(
                "tree",
                deterministic_uniform("event_id", "tree", seed=seed).alias("draw"),
                *INPUTS
            )
            .where(col("draw") < candidates_per_tree / pool_size)
        )
        return cls._of(
            candidates_df.groupBy("tree").applyInPandas(fit_tree, to_ddl(_TREE_FIELDS))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "IsolationForest":
        """Load a forest written by :meth:`save`."""
        return cls._of(Table(path, _TREE_FIELDS).read(spark))

    @classmethod
    def _of(cls, trees_df: DataFrame) -> "IsolationForest":
        table = trees_df.toArrow().sort_by("tree")
        return cls(*(np.array(table[name].to_pylist()) for name in _NODE_FIELDS))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the forest as a Parquet table with one row per tree."""
        node_arrays = {name: list(getattr(self, name)) for name in _NODE_FIELDS}
        table = pa.table({"tree": np.arange(len(self.depth)), **node_arrays})
        Table(path, _TREE_FIELDS).overwrite(spark.createDataFrame(table))

    def score(self) -> Column:
        """Return the anomaly score in (0, 1]. About 0.5 is normal, and higher is more anomalous.

        A forest fit on empty input has no trees and returns null.
        """
        if not len(self.depth):
            return lit(None).cast("double")
        leaf_index = _LeafIndex(self)

        @pandas_udf("double")
        def isolation_score(inputs_pdf: pd.DataFrame) -> pd.Series:
            return pd.Series(
                np.exp2(-leaf_index.mean_depth(inputs_pdf.to_numpy(float)))
            )

        return isolation_score(struct(*INPUTS))


class _LeafIndex:
    """Finds an event's leaf in every tree with one lookup per feature instead of one per level.

    Each leaf maps to a bit. For each interval between a feature's split thresholds, a bitmask marks
    the reachable leaves; ANDing the masks of all features yields one leaf per tree. See Lucchese et
    al., "QuickScorer" (SIGIR 2015).
    """

    def __init__(self, forest: IsolationForest) -> None:
        self.trees = len(forest.depth)
        self.edges = [
            np.unique(
                np.concatenate(
                    [forest.low[node_mask], forest.high[node_mask], [-np.inf, np.inf]]
                )
            )
            for node_mask in (forest.column == column for column in range(len(INPUTS)))
        ]
        words = [
            word
            for tree_id in range(self.trees)
            for word in self._words(forest, tree_id)
        ]
        masks, depths = zip(*words)
        self.masks = [np.stack(feature_masks, axis=1) for feature_masks in zip(*masks)]
        self.depths = np.concatenate(depths)

    def mean_depth(self, inputs: np.ndarray) -> np.ndarray:
        """Return the mean leaf depth across all trees for each row of ``inputs``."""
        word_offsets = np.arange(0, len(self.depths), _WORD_BITS + 1)
        total_depth = np.zeros(len(inputs))
        for start in range(0, len(inputs), _CHUNK_ROWS):
            chunk = slice(start, start + _CHUNK_ROWS)
            reachable = ~np.uint64(0)
            for edges, masks, values in zip(self.edges, self.masks, inputs[chunk].T):
                reachable &= masks[np.searchsorted(edges, values, "right") - 1]
            _, bit_length = np.frexp(reachable.view(np.int64))
            total_depth[chunk] = self.depths.take(word_offsets + bit_length).cumsum(
                axis=1
            )[:, -1]
        return total_depth / self.trees

    def _words(
        self, forest: IsolationForest, tree_id: int
    ) -> Iterator[tuple[list, np.ndarray]]:
        """Yield per-feature masks and leaf depths (indexed by bit length) for each word of a tree."""
        column = forest.column[tree_id]
        low = forest.low[tree_id]
        high = forest.high[tree_id]
        leaves, leaf_offset = [1], len(forest.depth[tree_id])
        while leaves[0] < leaf_offset:
            leaves = [
                2 * parent + side
                for parent in leaves
                for side in range(1 + (low[parent] < np.inf))
            ]
        for start in range(0, len(leaves), _WORD_BITS):
            subtree_masks = [0] * 2 * leaf_offset
            depths = np.zeros(_WORD_BITS + 1)
            for bit, leaf in enumerate(leaves[start : start + _WORD_BITS]):
                depths[bit + 1] = forest.depth[tree_id, leaf - leaf_offset]
                for shift in range(leaf.bit_length()):
                    subtree_masks[leaf >> shift] |= 1 << bit
            exclusion_masks = ~np.array(subtree_masks, np.uint64)
            masks = [np.full(len(edges), ~exclusion_masks[1]) for edges in self.edges]
            for node in np.flatnonzero(low < np.inf):
                values = self.edges[column[node]]
                goes_right = (low[node] <= values) & (values < high[node])
                masks[column[node]] &= exclusion_masks[2 * node + ~goes_right]
            yield masks, depths


def outlier_threshold(
    scored_df: DataFrame, contamination: float = CONTAMINATION
) -> float:
    """Return the score exceeded by a ``contamination`` fraction of rows, as closely as ties allow."""
    score = col("anomaly_score")
    (threshold,) = scored_df.agg(percentile_approx(score, 1 - contamination)).first()
    if threshold is None:
        return 1.0
    outlier_rates = (
        avg(is_outlier.cast("int"))
        for is_outlier in (score > threshold, score >= threshold)
    )
    without_ties, with_ties = scored_df.agg(*outlier_rates).first()
    if with_ties < 1 and abs(with_ties - contamination) < abs(
        without_ties - contamination
    ):
        return math.nextafter(threshold, 0)
    return threshold


def _average_path_length(num_samples: int) -> float:
    """Return the expected path length to isolate one of ``num_samples`` points by random splits."""
    if num_samples <= 2:
        return float(num_samples == 2)
    return (
        2 * (math.log(num_samples - 1) + np.euler_gamma)
        - 2 * (num_samples - 1) / num_samples
    )


def _grow_tree(
    sample: np.ndarray, max_depth: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Build one isolation tree and return its node arrays."""
    num_leaves = 2**max_depth
    column = np.zeros(num_leaves, dtype=np.int64)
    depth = np.zeros(num_leaves)
    low = np.full(num_leaves, np.inf)
    high = np.full(num_leaves, np.inf)
    stack = [(1, 0, sample)]
    while stack:
        node, level, rows = stack.pop()
        split = (
            _random_split(rows, rng) if level < max_depth and len(rows) > 1 else None
        )
        if split is None:
            depth[(node << (max_depth - level)) - num_leaves] = (
                level + _average_path_length(len(rows))
            )
            continue
        column[node], low[node], high[node] = split
        goes_right = (low[node] <= rows[:, column[node]]) & (
            rows[:, column[node]] < high[node]
        )
        stack += [
            (2 * node, level + 1, rows[~goes_right]),
            (2 * node + 1, level + 1, rows[goes_right]),
        ]
    avg_path_length = _average_path_length(len(sample))
    return [
        column,
        low,
        high,
        depth / avg_path_length if avg_path_length else np.ones(num_leaves),
    ]


def _random_split(
    rows: np.ndarray, rng: np.random.Generator
) -> tuple[int, float, float] | None:
    """Pick a random split on a non-constant feature, treating each one-hot column as a feature."""
    mins, maxs = rows.min(axis=0), rows.max(axis=0)
    splits = []
    for column in np.flatnonzero(mins < maxs):
        if column < len(NUMERIC_INPUTS):
            weight = rng.random()
            splits.append(
                (column, weight * mins[column] + (1 - weight) * maxs[column], np.inf)
            )
        else:
            splits += [
                (column, index, index + 1) for index in np.unique(rows[:, column])
            ]
    return splits[rng.integers(len(splits))] if splits else None
