"""NumPy kernels that run on executors over blocks of binned rows.

A *block* is a pair of feature groups and named columns. A *group* is dictionary-encoded: it holds
its feature indices, a table with one column per distinct bin combination, and each row's code (its
column in that table). Rows are aggregated by code first, so a text's components are processed once
for all rows in a node that share the text.

A tree's *splits* are keyed by node ID: the root is 1, and the children of n are 2n and 2n + 1.
A *node index* is a node's position in the tree's arrays. The ``descent`` and ``curvature`` keys
hold the negative gradient and the hessian of the loss.
"""

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

N_BINS = 256
# Approximate number of histogram bins a task holds in memory at a time.
HISTOGRAM_BINS = 2**20
# Gains per unit of hessian below this threshold are floating-point noise.
_MIN_GAIN = 1e-24
# Trees with up to this many nodes are evaluated split by split, and larger ones level by level.
_SMALL_TREE_MAX_NODES = 63

Block = tuple[list[tuple[np.ndarray, np.ndarray, np.ndarray]], dict[str, np.ndarray]]
# Feature, last bin on the left, gain, and each child's negative gradient, row count and hessian.
Split = tuple[int, int, float, list[float], list[float]]
Tree = dict[str, np.ndarray]


def to_bytes(bins: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(np.ascontiguousarray(bins, np.uint8))]
    return pa.Array.from_buffers(pa.binary(bins.shape[1]), len(bins), buffers)


def to_bins(packed: pa.Array) -> np.ndarray:
    """Convert a non-empty array of equal-length binary values to a matrix, one row per value."""
    width = len(packed[0].as_py())
    fixed_width = packed.cast(pa.binary(width))
    flat = np.frombuffer(
        fixed_width.buffers()[1],
        np.uint8,
        len(fixed_width) * width,
        fixed_width.offset * width,
    )
    return flat.reshape(-1, width)


def unpack_bins(features: pa.StructArray) -> np.ndarray:
    return np.hstack([to_bins(part) for part in features.flatten()])


def deduplicate_bins(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``bins`` into a table (one column per distinct row) and per-row codes."""
    encoded = to_bytes(bins).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(
        np.min_scalar_type(len(encoded.dictionary))
    )
    return np.ascontiguousarray(to_bins(encoded.dictionary).T), codes


def get_block_bytes(block: Block) -> int:
    groups, columns = block
    return sum(
        array.nbytes for arrays in (*groups, columns.values()) for array in arrays
    )


def concat_blocks(blocks: Sequence[Block]) -> Block:
    groups = []
    for parts in zip(*(block[0] for block in blocks)):
        features, tables, codes = zip(*parts)
        table, merged_codes = deduplicate_bins(np.hstack(tables).T)
        code_maps = np.split(
            merged_codes, np.cumsum([block_table.shape[1] for block_table in tables])
        )
        groups.append(
            (features[0], table, np.concatenate([*map(np.take, code_maps, codes)]))
        )
    names = blocks[0][1]
    return groups, {
        name: np.concatenate([block[1][name] for block in blocks]) for name in names
    }


def take_block_rows(block: Block, rows: np.ndarray) -> Block:
    """Select ``rows`` from a block, dropping unused bin combinations."""
    groups = []
    for features, table, all_codes in block[0]:
        codes = all_codes[rows]
        is_used = np.bincount(codes, minlength=table.shape[1]) > 0
        code_map = (np.cumsum(is_used) - 1).astype(codes.dtype)
        groups.append((features, table.compress(is_used, axis=1), code_map[codes]))
    return groups, {name: column[rows] for name, column in block[1].items()}


def build_tree(
    splits: dict[int, Split], root: Sequence[float] = (0.0, 0.0, 0.0)
) -> Tree:
    """Build a tree's arrays. Later splits only append nodes, and leaves point to themselves."""
    nodes = [1, *(2 * node + side for node in splits for side in (0, 1))]
    index_by_node = {node: idx for idx, node in enumerate(nodes)}
    neg_gradient, n_rows, hessian = np.array(
        [root, *(s for x in splits.values() for s in x[3:])]
    ).T
    tree = {
        "node": np.array(nodes),
        "feature": np.zeros(len(nodes), np.intp),
        "bin": np.full(len(nodes), N_BINS - 1, np.uint8),
        "gain": np.zeros(len(nodes)),
        "left": np.arange(len(nodes)),
        "value": neg_gradient / np.where(n_rows > 0, hessian, 1),
        "n_rows": n_rows,
        "curvature": hessian,
    }
    for split_idx, (node, split) in enumerate(splits.items()):
        for name, value in zip(
            ("left", "feature", "bin", "gain"), (2 * split_idx + 1, *split)
        ):
            tree[name][index_by_node[node]] = value
    return tree


def make_bin_reader(block: Block) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that takes one feature index per row and looks up each row's bin."""
    features, tables, codes = zip(*block[0])
    n_rows = len(codes[0])
    all_features = np.concatenate(features)
    group_ids = np.repeat(
        np.arange(len(tables)), [len(group_features) for group_features in features]
    )
    lengths = np.array([table.shape[1] for table in tables])[group_ids]
    code_offsets, bin_offsets = np.zeros((2, all_features.max() + 1), np.intp)
    code_offsets[all_features], bin_offsets[all_features] = (
        group_ids * n_rows,
        np.cumsum(lengths) - lengths,
    )
    bins, codes, rows = (
        np.concatenate(tables, None),
        np.concatenate(codes),
        np.arange(n_rows),
    )
    return lambda feature_idx: bins[
        bin_offsets[feature_idx] + codes[code_offsets[feature_idx] + rows]
    ]


def descend_one_level(
    tree: Tree, read_bins: Callable, node_indices: np.ndarray
) -> np.ndarray:
    return tree["left"][node_indices] + (
        read_bins(tree["feature"][node_indices]) > tree["bin"][node_indices]
    )


def find_leaf_indices(tree: Tree, read_bins: Callable, n_rows: int) -> np.ndarray:
    """Return the node index of each row's leaf in ``tree``."""
    node_indices = np.zeros(n_rows, np.intp)
    for _ in range(int(tree["node"].max()).bit_length() - 1):
        node_indices = descend_one_level(tree, read_bins, node_indices)
    return node_indices


def find_block_leaf_indices(tree: Tree, block: Block) -> np.ndarray:
    """Like ``find_leaf_indices``, but small trees evaluate each split once per bin combination."""
    groups, n_nodes = block[0], len(tree["node"])
    n_rows = len(groups[0][2])
    if n_nodes > _SMALL_TREE_MAX_NODES:
        return find_leaf_indices(tree, make_bin_reader(block), n_rows)
    node_indices = np.zeros(n_rows, np.uint8)
    # Parents precede their children, so rows are routed to a node before it is processed.
    for idx in np.flatnonzero(tree["left"] != np.arange(n_nodes)).tolist():
        for features, table, codes in groups:
            for bins in table[features == tree["feature"][idx]]:
                child_offsets = (
                    tree["left"][idx] - idx + (bins > tree["bin"][idx])
                ).astype(np.uint8)
                node_indices += child_offsets.take(codes) * (node_indices == idx)
    return node_indices.astype(np.intp)


def iter_staged_predictions(
    trees: Sequence[Tree], bins: np.ndarray, start: float
) -> Iterator[np.ndarray]:
    """Yield the cumulative predictions after each tree."""
    flat = bins.ravel()
    row_offsets = np.arange(len(bins)) * bins.shape[1]
    predictions = np.full(len(bins), start)
    for tree in trees:
        predictions += tree["value"][
            find_leaf_indices(tree, lambda idx: flat[row_offsets + idx], len(bins))
        ]
        yield predictions


def build_histograms(
    block: Block,
    node_indices: np.ndarray,
    active_nodes: np.ndarray,
    shape: tuple[int, int],
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the node index and histogram of each non-empty active node.

    Histograms sum the negative gradient, row count and hessian (unless it is 1) by feature and bin.
    """
    groups, columns = block
    n_bins = shape[1]
    batch_size = max(1, HISTOGRAM_BINS // (shape[0] * shape[1]))
    node_sizes = np.bincount(node_indices, minlength=active_nodes.max() + 1)
    active_nodes = active_nodes[node_sizes[active_nodes] > 0]
    for batch_start in range(0, len(active_nodes), batch_size):
        batch = active_nodes[batch_start : batch_start + batch_size]
        slot_by_node = np.full(len(node_sizes), -1)
        slot_by_node[batch] = np.arange(len(batch))
        slots = slot_by_node[node_indices]
        rows = (
            slice(None)
            if node_sizes[batch].sum() == len(node_indices)
            else np.flatnonzero(slots >= 0)
        )
        slots = slots[rows]
        stats = [columns["descent"][rows], None]
        if "curvature" in columns:
            stats.append(columns["curvature"][rows])
        sums = np.zeros((len(stats), shape[0], len(batch) * n_bins))
        for features, table, codes in groups:
            n_codes = table.shape[1]
            keys, partial_sums = _sum_by_key(
                slots * n_codes + codes[rows], len(batch) * n_codes, stats
            )
            slot_offsets = keys // n_codes * n_bins
            used_codes = keys % n_codes
            for feature, bins in zip(features, table):
                cells = slot_offsets + bins.take(used_codes)
                for stat_idx, partial_sum in enumerate(partial_sums):
                    sums[stat_idx, feature] = np.bincount(
                        cells, partial_sum, sums.shape[2]
                    )
        for slot, node_idx in enumerate(batch.tolist()):
            yield node_idx, sums[:, :, slot * n_bins : (slot + 1) * n_bins].copy()


def _sum_by_key(
    keys: np.ndarray, n_keys: int, stats: Sequence
) -> tuple[np.ndarray, list]:
    """Return the distinct keys and each statistic's per-key sum. ``stats[1]`` must count rows."""
    if n_keys > 8 * len(keys):
        distinct, keys = np.unique(keys, return_inverse=True)
        return distinct, [np.bincount(keys, stat).astype(float) for stat in stats]
    sums = [np.bincount(keys, stat) for stat in stats]
    distinct = np.flatnonzero(sums[1])
    return distinct, [total[distinct].astype(float) for total in sums]


def compute_node_totals(histogram: np.ndarray) -> list[float]:
    """Return a node's total negative gradient, row count and hessian.

    Excluded features have empty histograms, so totals come from the feature with the most rows.
    """
    totals = histogram.sum(axis=2)
    return totals[[0, 1, -1], totals[1].argmax()].tolist()


def find_best_split(histogram: np.ndarray, min_hessian: float) -> Split | None:
    """Return the split that most reduces the weighted squared error, taking the first on a tie."""
    left = histogram.cumsum(axis=2)
    right = left[:, :, -1:] - left
    is_valid = (left[1] * right[1] > 0) & (
        np.minimum(left[-1], right[-1]) >= min_hessian
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        scaled_diff = (left[0] / left[-1] - right[0] / right[-1]) / left[-1, :, -1:]
        gains = np.where(is_valid, left[-1] * right[-1] * scaled_diff * scaled_diff, 0)
    # Compare in single precision so that summation order does not affect tie-breaking.
    feature, split_bin = divmod(int(gains.astype(np.float32).argmax()), gains.shape[1])
    if gains[feature, split_bin] <= _MIN_GAIN:
        return None
    child_totals = (
        side[[0, 1, -1], feature, split_bin].tolist() for side in (left, right)
    )
    return feature, split_bin, float(gains[feature, split_bin]), *child_totals


def grow_subtrees(
    block: Block,
    existing_splits: dict[int, Split],
    shape: tuple[int, int],
    max_depth: int,
    min_hessian: float,
) -> list[tuple[int, Split]]:
    """Grow subtrees under the leaves whose rows make up ``block``, and return the new splits."""
    splits = dict(existing_splits)
    tree = build_tree(existing_splits)
    read_bins = make_bin_reader(block)
    node_indices = block[1]["place"].astype(np.intp)
    active_nodes = np.flatnonzero(np.bincount(node_indices))
    while len(active_nodes := active_nodes[tree["node"][active_nodes] < 2**max_depth]):
        for node_idx, histogram in build_histograms(
            block, node_indices, active_nodes, shape
        ):
            if split := find_best_split(histogram, min_hessian):
                splits[int(tree["node"][node_idx])] = split
        active_nodes = np.arange(len(tree["node"]), 2 * len(splits) + 1)
        tree = build_tree(splits)
        node_indices = descend_one_level(tree, read_bins, node_indices)
    return list(splits.items())[len(existing_splits) :]
