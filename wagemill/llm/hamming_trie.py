"""Hamming distance self-join of 64-bit values, using pairwise traversal of a binary trie.

Each node pair tracks the Hamming distance between its two prefixes, and is pruned as soon as that
exceeds the distance budget. Spark expands the upper levels several bits at a time, and keeps
splitting pairs that hold too many values. Each small pair is then searched within a single task.

Matching values differ by at most half the budget in their upper 32 bits, or else by less than the
remaining budget in their lower 32 bits. The trie is therefore traversed twice, the second time with
the halves swapped, so each pass can prune its dense first 32 levels with a much tighter budget.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagemill.folders import materialize
from wagemill.llm.arrays import run_start_mask
from wagemill.operators.skew import aggregate_for_join

_STRIDE = 6
_NODE_PAIR_KEY = ["swapped", "prefix", "difference"]


def _first_half_budgets(max_distance: int) -> tuple[int, int]:
    """Return the distance budgets for the first 32 levels of the unswapped and swapped passes."""
    return max_distance // 2, max_distance - max_distance // 2 - 1


def find_close_pairs(
    keys: np.ndarray,
    depth: int,
    prefix_distance: int,
    first_half_budget: int,
    max_distance: int,
) -> np.ndarray:
    """Traverse a node pair from ``depth`` to the leaves and return index pairs of matching keys.

    ``keys`` are the sorted, distinct values under both nodes. A ``prefix_distance`` of zero means
    that a node is paired with itself.
    """
    starts = np.flatnonzero(run_start_mask(keys >> np.uint64(64 - depth)))
    matches = [np.empty((2, 0), np.int64)]
    if prefix_distance and len(starts) == 1:
        return matches[0]
    left, right, mismatches = np.array(
        [[0], [len(starts) - 1], [prefix_distance]], np.int32
    )
    while True:
        # Single-value nodes no longer branch, so compare their full keys in one step.
        is_leaf = np.diff(starts, append=len(keys)) == 1
        is_leaf_pair = is_leaf[left] & is_leaf[right]
        leaves = starts[np.stack([left[is_leaf_pair], right[is_leaf_pair]])]
        distance = np.bitwise_count(keys[leaves[0]] ^ keys[leaves[1]])
        matches.append(leaves[:, (distance > 0) & (distance <= max_distance)])
        left = left[~is_leaf_pair]
        right = right[~is_leaf_pair]
        mismatches = mismatches[~is_leaf_pair]
        if not len(left):
            return np.concatenate(matches, axis=1)

        depth += 1
        prefixes = keys >> np.uint64(64 - depth)
        child_starts = np.flatnonzero(run_start_mask(prefixes))
        parents = np.searchsorted(starts, child_starts, side="right") - 1
        children = np.full((2, len(starts)), -1, np.int32)
        children[prefixes[child_starts] & np.uint64(1), parents] = np.arange(
            len(child_starts)
        )
        level_budget = first_half_budget if depth <= 32 else max_distance
        frontier = []
        for left_bit, right_bit in ((0, 0), (0, 1), (1, 0), (1, 1)):
            pairs = children[left_bit, left], children[right_bit, right]
            child_mismatches = mismatches + (left_bit ^ right_bit)
            valid = (
                (pairs[0] >= 0)
                & (pairs[0] <= pairs[1])
                & (child_mismatches <= level_budget)
            )
            frontier.append(
                np.stack([pairs[0][valid], pairs[1][valid], child_mismatches[valid]])
            )
        (left, right, mismatches), starts = (
            np.concatenate(frontier, axis=1),
            child_starts,
        )


def _find_component_roots(num_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(num_nodes)
    while (edge_roots := roots[edges]).size and (
        unmerged := edge_roots[0] != edge_roots[1]
    ).any():
        edges = edges[:, unmerged]
        edge_roots = edge_roots[:, unmerged]
        np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots


def _trie_key() -> Column:
    """Return ``value``, with its 32-bit halves exchanged for the swapped pass."""
    swapped = F.shiftleft("value", 32).bitwiseOR(F.shiftrightunsigned("value", 32))
    return F.when(F.col("swapped"), swapped).otherwise(F.col("value"))


def _assign_node_pairs(df: DataFrame, depth: int, max_distance: int) -> DataFrame:
    """Assign each value to every node pair at ``depth`` that could still contain a match.

    A pair is keyed by the smaller of its two prefixes and their XOR.
    """
    flip_masks = [
        mask for mask in range(1 << _STRIDE) if mask.bit_count() <= max_distance
    ]
    shifted_mask = F.shiftleft(F.col("flip").cast("long"), 64 - depth)
    unswapped_budget, swapped_budget = _first_half_budgets(max_distance)
    upper_distance = F.bit_count(F.shiftrightunsigned("difference", 32))
    key_prefix = F.shiftleft(F.shiftrightunsigned(_trie_key(), 64 - depth), 64 - depth)
    return (
        df.withColumn("flip", F.explode(F.lit(flip_masks)))
        .withColumn("difference", F.col("difference").bitwiseOR(shifted_mask))
        .filter(F.bit_count("difference") <= max_distance)
        .filter(
            upper_distance
            <= F.when(F.col("swapped"), swapped_budget).otherwise(unswapped_budget)
        )
        .withColumn(
            "prefix", F.least(key_prefix, key_prefix.bitwiseXOR(F.col("difference")))
        )
        .select(*_NODE_PAIR_KEY, "value")
    )


def find_hamming_edges(
    values: DataFrame, max_distance: int, max_group_size: int = 200_000
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all close ``value`` pairs.

    Input values must be distinct. Each node pair emits a spanning forest of its matches, which
    avoids quadratic output for dense clusters. No task processes more than ``max_group_size``
    values at once.
    """
    if not 0 <= max_distance < 64 or max_group_size < 32:
        raise ValueError(
            "the budget must be from 0 to 63, and a task must take 32 values"
        )

    def build_spanning_forest(group: pa.Table) -> pa.Table:
        swapped, depth, prefix_distance = (
            group[name][0].as_py() for name in ("swapped", "depth", "errors")
        )
        keys = group["key"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        first_half_budget = _first_half_budgets(max_distance)[swapped]
        matches = find_close_pairs(
            keys[order], depth, prefix_distance, first_half_budget, max_distance
        )
        members = group["value"].to_numpy()[order]
        roots = members[_find_component_roots(len(keys), matches)]
        return pa.table({"a": members[members != roots], "b": roots[members != roots]})

    swap_flag = F.explode(F.lit([False, True])).alias("swapped")
    pending = values.select(
        "value", swap_flag, F.lit(0).cast("long").alias("difference")
    )
    small_groups = None
    for depth in range(_STRIDE, 64, _STRIDE):
        pending = _assign_node_pairs(pending, depth, max_distance)
        group_sizes = aggregate_for_join(
            pending, _NODE_PAIR_KEY, F.count("*").alias("size")
        )
        oversized = group_sizes.filter(F.col("size") > max_group_size)
        finished = oversized.isEmpty()
        ready = (
            pending
            if finished
            else pending.join(oversized, _NODE_PAIR_KEY, "left_anti")
        )
        ready = ready.withColumn("depth", F.lit(depth))
        small_groups = (
            ready if small_groups is None else small_groups.unionByName(ready)
        )
        if finished:
            break
        pending = materialize(
            pending.join(oversized, _NODE_PAIR_KEY, "left_semi"), "trie-level"
        )
    return (
        small_groups.withColumns(
            {"key": _trie_key(), "errors": F.bit_count("difference")}
        )
        .groupBy(*_NODE_PAIR_KEY, "depth")
        .applyInArrow(build_spanning_forest, "a long, b long")
    )
