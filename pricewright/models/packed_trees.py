"""Distributed regression tree training on packed features, using the full dataset.

At each level, tasks aggregate their cached rows into per-node histograms, which are reduced by
node to find the best split. Deep trees have more histogram bins than rows, so the rows of small
nodes are instead shuffled once and their subtrees are grown locally within tasks. Only splits are
collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.models import tree_kernels as kernels
from pricewright.models.packed_booster import PackedBooster
from pricewright.models.packing import Bins
from pricewright.models.tree_kernels import N_BINS, Block, Split, Tree
from pricewright.spec import FEATURES, LABEL

_BLOCK_BYTES = 2**26
_ROWS_PER_PARTITION = 2**21
# Maximum cells (rows x features) per task for local subtree training, before text deduplication.
_LOCAL_FINISH_CELLS = 2**28
# Features are grouped as long as each distinct bin combination averages at least this many rows.
_ROWS_PER_COMBINATION = 8
_GROUPING_SAMPLE_ROWS = 10_000
# Every pass reapplies the uncached trees. Cache predictions once they total this many levels.
_LEVELS_PER_CACHE = 8
# After this many chained caches, recompute from the initial RDD to bound the lineage.
_MAX_LINEAGE = 25
_MAX_DEPTH = 30

# Maps a block with ``label``, ``prediction`` and a random ``key`` per row to the rows and features
# a tree trains on, with the negative gradient (``descent``) and, unless 1, hessian (``curvature``).
StepFn = Callable[[Block], Block]


class PackedFit:
    """Training state for one fit: the cached rows and their predictions from the trees so far."""

    def __init__(
        self, rows: DataFrame, max_depth: int, max_bins: int, start: float
    ) -> None:
        if not 0 <= max_depth <= _MAX_DEPTH:
            raise ValueError(
                f"a tree's depth must lie between 0 and {_MAX_DEPTH}, not {max_depth}"
            )
        self.bins = Bins.of(rows)
        self._spark = rows.sparkSession
        self._max_depth = max_depth
        self._start = start
        self._cuts = self.bins.thinned(max_bins)
        self._shape = len(self._cuts), max_bins
        self._cores = self._spark.sparkContext.defaultParallelism
        n_partitions = self._cores * math.ceil(
            rows.count() / _ROWS_PER_PARTITION / self._cores
        )
        blocks = _blocks(
            rows.coalesce(n_partitions), self._cuts, self.bins.shown, start
        )
        self._first = self._blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
        self._trees: list[Tree] = []
        self._n_cached = self._n_caches = 0

    def close(self) -> None:
        self._first.unpersist()
        self._blocks.unpersist()

    def booster(self) -> PackedBooster:
        trees = []
        for tree in self._trees:
            split_bins = tree["bin"].copy()
            for idx in np.flatnonzero(tree["gain"]):
                split_bins[idx] = self._cuts[tree["feature"][idx]][split_bins[idx]]
            trees.append(tree | {"bin": split_bins})
        return PackedBooster(self._spark, trees, self._start, self.bins)

    def add_tree(
        self, step_fn: StepFn, rate: float, min_hessian_fn: Callable[[float], float]
    ) -> None:
        """Fit the next tree. ``min_hessian_fn`` maps the root's hessian sum to a leaf's minimum."""
        if (len(self._trees) - self._n_cached) * self._max_depth >= _LEVELS_PER_CACHE:
            self._cache_predictions()
        blocks = _add_tree_predictions(self._blocks, self._trees[self._n_cached :]).map(
            step_fn
        )
        results = self._split_level(
            blocks, kernels.build_tree({}), np.arange(1), min_hessian_fn
        )
        root_totals = results[0][0] if results else [0.0, 0.0, 0.0]
        splits = (
            {1: results[0][1]} if results and results[0][1] and self._max_depth else {}
        )
        min_hessian = min_hessian_fn(root_totals[-1])
        max_task_rows = self._rows_to_finish(root_totals[1])
        n_visited, small_nodes = 1, []
        while n_visited < len(
            (tree := kernels.build_tree(splits, root_totals))["node"]
        ):
            frontier = n_visited + np.flatnonzero(
                tree["node"][n_visited:] < 2**self._max_depth
            )
            n_visited = len(tree["node"])
            is_small = tree["n_rows"][frontier] <= max_task_rows
            small_nodes += frontier[is_small].tolist()
            results = self._split_level(
                blocks, tree, frontier[~is_small], lambda _: min_hessian
            )
            splits |= {
                int(tree["node"][idx]): split
                for idx, (_, split) in results.items()
                if split
            }
        if small_nodes:
            splits.update(
                self._finish(
                    blocks,
                    splits,
                    _assign_tasks(tree, small_nodes, max_task_rows),
                    min_hessian,
                )
            )
        tree = kernels.build_tree(splits, root_totals)
        self._trees.append(tree | {"value": tree["value"] * rate})

    def _rows_to_finish(self, n_rows: float) -> float:
        """Return the per-task row limit for local subtrees, or 0 if all histograms stay small."""
        if (
            2 ** (self._max_depth - 1) * math.prod(self._shape)
            <= kernels.HISTOGRAM_BINS
        ):
            return 0
        return min(_LOCAL_FINISH_CELLS / self._shape[0], 1.25 * n_rows / self._cores)

    def _split_level(
        self,
        blocks: RDD,
        tree: Tree,
        active_nodes: np.ndarray,
        min_hessian_fn: Callable[[float], float],
    ) -> dict[int, tuple[list[float], Split | None]]:
        """Return the totals and best split of each non-empty active node, keyed by node index."""
        if not len(active_nodes):
            return {}
        shape = self._shape

        def compute_histograms(block: Block) -> Iterator[tuple[int, np.ndarray]]:
            return kernels.build_histograms(
                block, kernels.find_block_leaf_indices(tree, block), active_nodes, shape
            )

        def select_split(histogram: np.ndarray) -> tuple[list[float], Split | None]:
            totals = kernels.compute_node_totals(histogram)
            return totals, kernels.find_best_split(
                histogram, min_hessian_fn(totals[-1])
            )

        histograms = blocks.flatMap(compute_histograms).reduceByKey(
            add, min(len(active_nodes), self._cores), int
        )
        return dict(
            sorted(_collect_and_clean_shuffles(histograms.mapValues(select_split)))
        )

    def _finish(
        self,
        blocks: RDD,
        splits: dict[int, Split],
        task_by_node: np.ndarray,
        min_hessian: float,
    ) -> list[tuple[int, Split]]:
        tree = kernels.build_tree(splits)
        shape = self._shape
        max_depth = self._max_depth

        def split_by_task(block: Block) -> Iterator[tuple[int, Block]]:
            groups, columns = block
            leaf_indices = kernels.find_block_leaf_indices(tree, block)
            indexed_block = groups, columns | {
                "place": leaf_indices.astype(np.min_scalar_type(len(task_by_node)))
            }
            task_ids = task_by_node[leaf_indices]
            boundaries = np.cumsum(np.bincount(task_ids + 1))
            for task_id, rows in enumerate(
                np.split(np.argsort(task_ids, kind="stable"), boundaries)[1:]
            ):
                if len(rows):
                    yield task_id, kernels.take_block_rows(indexed_block, rows)

        def grow_local_subtrees(
            partition: Iterator[tuple[int, Block]],
        ) -> Iterator[tuple[int, Split]]:
            if task_blocks := [block for _, block in partition]:
                block = kernels.concat_blocks(task_blocks)
                yield from kernels.grow_subtrees(
                    block, splits, shape, max_depth, min_hessian
                )

        partitioned = blocks.flatMap(split_by_task).partitionBy(
            int(task_by_node.max()) + 1, int
        )
        return _collect_and_clean_shuffles(
            partitioned.mapPartitions(grow_local_subtrees)
        )

    def _cache_predictions(self) -> None:
        self._n_caches += 1
        if self._n_caches % _MAX_LINEAGE:
            blocks = _add_tree_predictions(self._blocks, self._trees[self._n_cached :])
        else:
            blocks = _add_tree_predictions(self._first, self._trees[:])
        blocks.persist(StorageLevel.MEMORY_AND_DISK).count()
        if self._blocks is not self._first:
            self._blocks.unpersist()
        self._blocks, self._n_cached = blocks, len(self._trees)


def _collect_and_clean_shuffles(rdd: RDD) -> list:
    """Collect ``rdd`` and delete its shuffle files. A fit runs too many shuffles to wait for GC."""
    collected = rdd.collect()
    rdd.cleanShuffleDependencies()
    return collected


def _assign_tasks(
    tree: Tree, node_indices: list[int], max_task_rows: float
) -> np.ndarray:
    """Bin-pack ``node_indices`` into tasks of at most ``max_task_rows``. Other nodes map to -1."""
    task_by_node = np.full(len(tree["node"]), -1)
    task_loads = np.zeros(len(node_indices))
    for node_idx in sorted(node_indices, key=lambda idx: -tree["n_rows"][idx]):
        task_by_node[node_idx] = np.argmax(
            task_loads + tree["n_rows"][node_idx] <= max_task_rows
        )
        task_loads[task_by_node[node_idx]] += tree["n_rows"][node_idx]
    return task_by_node


def _add_tree_predictions(blocks: RDD, trees: list[Tree]) -> RDD:
    def update_predictions(block: Block) -> Block:
        predictions = block[1]["prediction"]
        for tree in trees:
            predictions = (
                predictions
                + tree["value"][kernels.find_block_leaf_indices(tree, block)]
            )
        return block[0], block[1] | {"prediction": predictions}

    return blocks.map(update_predictions) if trees else blocks


def _blocks(
    rows: DataFrame, cuts: list[np.ndarray], selected_features: list[int], start: float
) -> RDD:
    """Convert ``rows`` to an RDD of size-bounded blocks, rebinned according to ``cuts``."""
    bin_map = np.array(
        [np.searchsorted(feature_cuts, np.arange(N_BINS)) for feature_cuts in cuts],
        np.uint8,
    )
    feature_groups = _group_features(rows, bin_map, selected_features)

    def batch_to_block(batch: pa.RecordBatch) -> Block:
        parts = [kernels.to_bins(part) for part in batch[0].flatten()]
        groups = []
        for part, offset, features in feature_groups:
            if len(features) == parts[part].shape[1]:
                table, codes = kernels.deduplicate_bins(parts[part])
                groups.append((features, bin_map[features[:, None], table], codes))
            else:
                group_bins = np.array(
                    [
                        bin_map[idx].take(parts[part][:, idx - offset])
                        for idx in features
                    ]
                )
                groups.append((features, *kernels.deduplicate_bins(group_bins.T)))
        key_columns = {
            name: np.array(batch[name]).view(np.uint64) for name in ("key", "row_no")
        }
        return groups, key_columns | {"label": np.array(batch[LABEL])}

    def merge_and_serialize(buffered_blocks: list[Block]) -> pa.RecordBatch:
        groups, columns = kernels.concat_blocks(buffered_blocks)
        # Rows are sampled by content hash. Duplicates within a block also add their row number.
        is_duplicate = np.ones(len(columns["key"]), bool)
        is_duplicate[np.unique(columns["key"], return_index=True)[1]] = False
        columns["key"] += (columns.pop("row_no") + 1) * is_duplicate
        columns["prediction"] = np.full(len(is_duplicate), start)
        return pa.record_batch({"block": [cloudpickle.dumps((groups, columns))]})

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_blocks, n_bytes = [], 0
        for batch in batches:
            buffered_blocks.append(batch_to_block(batch))
            n_bytes += kernels.get_block_bytes(buffered_blocks[-1])
            if n_bytes >= _BLOCK_BYTES:
                yield merge_and_serialize(buffered_blocks)
                buffered_blocks, n_bytes = [], 0
        if buffered_blocks:
            yield merge_and_serialize(buffered_blocks)

    keyed_df = rows.select(FEATURES, LABEL).withColumns(
        {"key": F.xxhash64(FEATURES, LABEL), "row_no": F.monotonically_increasing_id()}
    )
    return keyed_df.mapInArrow(build_blocks, "block binary").rdd.map(
        lambda row: cloudpickle.loads(row[0])
    )


def _group_features(
    rows: DataFrame, bin_map: np.ndarray, selected_features: list[int]
) -> list[tuple[int, int, np.ndarray]]:
    """Return each group's packed part index, that part's feature offset, and its feature indices.

    The first part is split into runs of features with low combined cardinality. A small sample is
    enough to estimate this, since grouping affects only training speed, not the resulting trees.
    """
    sample = (
        rows.select(FEATURES)
        .limit(_GROUPING_SAMPLE_ROWS)
        .toArrow()
        .column(0)
        .combine_chunks()
    )
    groups, offset = [], 0
    for part, bins in enumerate(map(kernels.to_bins, sample.flatten())):
        features = sorted(
            idx for idx in selected_features if offset <= idx < offset + bins.shape[1]
        )
        boundaries, codes = [], np.zeros(len(bins), np.int64)
        for position, idx in enumerate(features if part == 0 else ()):
            feature_bins = bin_map[idx][bins[:, idx]].astype(np.int64)
            distinct, codes = np.unique(
                codes * N_BINS + feature_bins, return_inverse=True
            )
            if len(distinct) * _ROWS_PER_COMBINATION > len(bins):
                boundaries.append(position)
                codes = feature_bins
        groups += [
            (part, offset, run)
            for run in np.split(np.array(features), boundaries)
            if len(run)
        ]
        offset += bins.shape[1]
    return groups
