"""Build an inner-product nearest-neighbour graph with NN-descent (Dong et al., 2011).

NN-descent assumes that a neighbour's neighbour is likely a neighbour. Starting from random lists,
each iteration self-joins the graph. A node's *candidate group* consists of its neighbours and its
nearest reverse neighbours. Group members are compared pairwise, and each keeps its top matches so
far. Group size is bounded regardless of a hub's in-degree, and identical vectors share one node.

Nodes are partitioned into parts of bounded size. A part receives each vector that its groups need
once, and emits at most one list of proposals per node. Vectors and proposals are streamed in
batches, so a task holds a single copy of the vectors and only the top-scoring proposals.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagemill.folders import materialize
from wagemill.llm.arrays import (
    flatten_lists,
    build_list_array,
    to_single_array,
    concat_ranges,
    run_start_mask,
)
from wagemill.llm.blocks import part_for_id, streaming_cogroup

_VALUES_PER_PART = 600_000
_GROUPS_PER_BATCH = 64
_PROPOSALS_PER_GROUP = 4
_PAIRS_PER_BATCH = 1 << 18

# Parallel arrays of owner (source) nodes, candidate neighbours and similarity scores.
ScoredPairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def select_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for rows with an id and a finite, non-zero embedding.

    Duplicate ids are resolved by keeping the minimum embedding.
    """
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    by_id = df.filter(is_valid).groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.min("embedding").alias("vector"))


def to_padded_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded or truncated to ``width``."""
    values, lengths = flatten_lists(vectors)
    if (lengths == width).all():
        return values.reshape(len(lengths), width)
    padded = np.zeros((len(lengths), max(width, lengths.max())), values.dtype)
    padded[np.arange(padded.shape[1]) < lengths[:, None]] = values
    return padded[:, :width]


def top_k_per_owner(owners: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each owner's top ``k`` scores, by owner and then descending score."""
    order = np.argsort(-scores, kind="stable")
    order = order[
        np.sort(owners[order].astype(np.int64) << 32 | np.arange(len(order)))
        & 2**32 - 1
    ]
    sizes = np.diff(np.flatnonzero(run_start_mask(owners[order])), append=len(order))
    return order[concat_ranges(0, sizes) < k]


def _distinct_pair_indices(owners: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return the first index of each distinct pair, sorted by pair. Values must fit in 32 bits."""
    return np.unique(owners.astype(np.int64) << 32 | candidates, return_index=True)[1]


def _top_k_pairs(pairs: Iterable[ScoredPairs], k: int) -> ScoredPairs:
    """Return each owner's top ``k`` distinct pairs, by owner and then descending score."""
    owners, candidates, scores = map(np.concatenate, zip(*pairs))
    unique_idx = _distinct_pair_indices(
        owners, np.unique(candidates, return_inverse=True)[1]
    )
    top_idx = unique_idx[top_k_per_owner(owners[unique_idx], scores[unique_idx], k)]
    return owners[top_idx], candidates[top_idx], scores[top_idx]


def _index_group_members(groups: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted member ids and one row of indices into them per group, padded with -1."""
    members, sizes = flatten_lists(groups["members"])
    centres = np.repeat(
        np.unique(groups["centre"].to_numpy(), return_inverse=True)[1], sizes
    )
    nodes, members = np.unique(members, return_inverse=True)
    unique_idx = _distinct_pair_indices(centres, members)
    sizes = np.bincount(centres[unique_idx])
    member_idx = np.full((len(sizes), sizes.max()), -1, np.int32)
    member_idx[centres[unique_idx], concat_ranges(0, sizes)] = members[unique_idx]
    return nodes, member_idx


def _score_group_pairs(
    nodes: np.ndarray,
    member_idx: np.ndarray,
    members: Iterable[pa.RecordBatch],
    width: int,
    per_group: int,
) -> list[ScoredPairs]:
    """Return each member's top matches in each of its groups that score above its ``floor``."""
    vectors, thresholds = None, np.empty(len(nodes))
    for batch in members:
        batch_vectors = to_padded_matrix(batch["vector"], width)
        if vectors is None:
            vectors = np.zeros((len(nodes), width), batch_vectors.dtype)
        node_idx = np.searchsorted(nodes, batch["node"].to_numpy())
        vectors[node_idx], thresholds[node_idx] = (
            batch_vectors,
            batch["floor"].to_numpy(),
        )

    scored_pairs = []
    k = min(per_group, member_idx.shape[1])
    for start in range(0, len(member_idx), _GROUPS_PER_BATCH):
        chunk = member_idx[start : start + _GROUPS_PER_BATCH]
        group_vectors = vectors[chunk].astype(np.float64)
        scores = group_vectors @ group_vectors.transpose(0, 2, 1)
        scores += np.where(chunk < 0, -np.inf, 0)[:, None, :]
        np.einsum("cii->ci", scores)[:] = -np.inf
        chunk_thresholds = np.where(chunk < 0, np.inf, thresholds[chunk])
        group, slot = np.nonzero(scores.max(axis=2) > chunk_thresholds)
        scores = scores[group, slot]
        top_idx = np.argpartition(scores, -k, axis=1)[:, -k:]
        scores = np.take_along_axis(scores, top_idx, axis=1)
        row, col = np.nonzero(scores > chunk_thresholds[group, slot, None])
        pairs = chunk[group[row], slot[row]], chunk[group[row], top_idx[row, col]]
        scored_pairs.append((*pairs, scores[row, col]))
    return scored_pairs


def _propose_neighbours(
    groups: pa.Table,
    members: Iterable[pa.RecordBatch],
    width: int,
    degree: int,
    per_group: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each member's top candidates from these groups, one shard of members at a time."""
    nodes, member_idx = _index_group_members(groups)
    scored = _score_group_pairs(nodes, member_idx, members, width, per_group)
    num_shards = -(-sum(len(owners) for owners, _, _ in scored) // _PAIRS_PER_BATCH)
    for shard in range(num_shards):
        masks = (owners % num_shards == shard for owners, _, _ in scored)
        shard_pairs = (
            tuple(column[mask] for column in pairs)
            for pairs, mask in zip(scored, masks)
        )
        owners, candidates, scores = _top_k_pairs(shard_pairs, degree)
        starts = np.flatnonzero(run_start_mask(owners))
        offsets = np.append(starts, len(owners))
        yield pa.record_batch(
            {
                "node": nodes[owners[starts]],
                "neighbours": build_list_array(nodes[candidates], offsets),
                "scores": build_list_array(scores, offsets),
            }
        )


def _update_neighbours(
    graph: pa.Table, proposals: Iterable[pa.RecordBatch], degree: int
) -> Iterator[pa.RecordBatch]:
    """Merge proposals into each node's top neighbours, counting the new ones in ``gained``."""
    graph = graph.sort_by("node")
    nodes = graph["node"].to_numpy()

    def to_pairs(adjacency: pa.Table | pa.RecordBatch) -> ScoredPairs:
        neighbours, sizes = flatten_lists(adjacency["neighbours"])
        owners = np.repeat(np.searchsorted(nodes, adjacency["node"].to_numpy()), sizes)
        return owners, neighbours, flatten_lists(adjacency["scores"])[0]

    old = to_pairs(graph)
    buffer, num_pending = [old], 0
    for batch in proposals:
        buffer.append(to_pairs(batch))
        if (num_pending := num_pending + len(buffer[-1][0])) >= _PAIRS_PER_BATCH:
            buffer = [_top_k_pairs(buffer, degree)]
            num_pending = 0
    owners, neighbours, scores = _top_k_pairs(buffer, degree)

    all_owners = np.append(old[0], owners)
    all_neighbours = np.append(old[1], neighbours)
    unique_idx = _distinct_pair_indices(
        all_owners, np.unique(all_neighbours, return_inverse=True)[1]
    )
    offsets = np.searchsorted(owners, np.arange(len(graph) + 1))
    yield pa.record_batch(
        {
            "node": nodes,
            "vector": to_single_array(graph["vector"]),
            "neighbours": build_list_array(neighbours, offsets),
            "scores": build_list_array(scores, offsets),
            "gained": np.bincount(
                all_owners[unique_idx[unique_idx >= len(old[0])]], minlength=len(graph)
            ),
        }
    )


def with_node_part(df: DataFrame, num_parts: int) -> DataFrame:
    """Add a ``part`` column with the partition id of each row's ``node``."""
    return df.withColumn("part", part_for_id(F.col("node"), num_parts).cast("int"))


def _reverse_neighbours(graph: DataFrame, k: int) -> DataFrame:
    """Collect the ``k`` nearest reverse neighbours of each ``centre`` as ``members``."""
    edges = graph.select("node", F.inline(F.arrays_zip("neighbours", "scores")))
    window = Window.partitionBy("neighbours").orderBy(F.desc("scores"), "node")
    return (
        edges.withColumn("rank", F.row_number().over(window))
        .filter(F.col("rank") <= k)
        .groupBy(F.col("neighbours").alias("centre"))
        .agg(F.collect_list("node").alias("members"))
    )


def _random_candidate_groups(graph: DataFrame, num_groups: int, seed: int) -> DataFrame:
    """Hash nodes into ``num_groups`` groups twice, with different salts so that groups overlap."""

    def group_id(salt: int) -> Column:
        return (
            F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), "node"), F.lit(num_groups))
            + salt * num_groups
        )

    centre = F.explode(F.array(group_id(0), group_id(1)))
    return graph.select(centre.alias("centre"), F.array("node").alias("members"))


@dataclass(frozen=True)
class NeighbourGraph:
    """A graph index for approximate nearest-neighbour search.

    ``rows`` holds every indexed ``vec_id`` and ``vector``. ``nodes`` holds each distinct ``vector``,
    its minimum id as ``node``, and its forward and reverse ``neighbours``. ``size`` is the number
    of nodes.
    """

    rows: DataFrame
    nodes: DataFrame
    size: int
    dimensions: int
    parts: int


def build_graph(
    embeddings: DataFrame, degree: int = 32, settled_share: float = 0.2, seed: int = 0
) -> NeighbourGraph:
    """Index the ``vec_id`` and ``embedding`` rows that pass ``select_valid_vectors``.

    The graph has converged once an iteration replaces at most ``settled_share`` of the ``degree``
    neighbours per node. Vectors of different lengths are zero-padded for comparison. Each
    iteration is materialized in the shared folder.
    """
    if degree < 1 or settled_share <= 0:
        raise ValueError("the degree and the settled share must be positive")
    vectors = materialize(select_valid_vectors(embeddings), "vectors")
    graph = vectors.groupBy("vector").agg(F.min("vec_id").alias("node"))
    num_nodes, width = graph.agg(
        F.count("*"), F.zeroifnull(F.max(F.size("vector")))
    ).first()
    # Vectors and queries are replicated to every part that needs them, so use the fewest parts
    # that occupy all cores and stay within the size limit.
    num_cores = vectors.sparkSession.sparkContext.defaultParallelism
    num_parts = max(
        num_cores, -(-num_nodes * max(width, 2 * degree) // _VALUES_PER_PART)
    )
    graph = graph.select(
        "node",
        "vector",
        F.array().cast("array<long>").alias("neighbours"),
        F.array().cast("array<double>").alias("scores"),
    )
    list_fields = "neighbours array<long>, scores array<double>"
    schema = f"node long, vector {vectors.schema['vector'].dataType.simpleString()}, {list_fields}"

    def refine_graph(graph: DataFrame, groups: DataFrame, per_group: int) -> DataFrame:
        groups = groups.withColumn(
            "part", part_for_id(F.col("centre"), num_parts).cast("int")
        )
        threshold = F.coalesce(F.get("scores", degree - 1), F.lit(float("-inf")))
        members = (
            groups.select(
                F.col("part").alias("home"), F.explode("members").alias("node")
            )
            .distinct()
            .join(graph.select("node", "vector", threshold.alias("floor")), "node")
            .withColumnRenamed("home", "part")
        )
        proposals = streaming_cogroup(
            groups,
            members,
            num_parts,
            lambda table, batches: _propose_neighbours(
                table, batches, width, degree, per_group
            ),
            f"node long, {list_fields}",
        )
        updated = streaming_cogroup(
            with_node_part(graph.drop("gained"), num_parts),
            with_node_part(proposals, num_parts),
            num_parts,
            lambda table, batches: _update_neighbours(table, batches, degree),
            f"{schema}, gained long",
        )
        return materialize(updated, "neighbour-graph")

    graph = refine_graph(
        graph,
        _random_candidate_groups(graph, max(num_nodes // degree, 1), seed),
        degree,
    )
    while (
        graph.agg(F.sum("gained")).first()[0] or 0
    ) > settled_share * degree * num_nodes:
        forward_members = F.array_append("neighbours", F.col("node")).alias("members")
        groups = graph.select(F.col("node").alias("centre"), forward_members).union(
            _reverse_neighbours(graph, degree)
        )
        graph = refine_graph(graph, groups, _PROPOSALS_PER_GROUP)

    all_neighbours = F.array_union("neighbours", F.coalesce("members", "neighbours"))
    nodes = graph.join(
        _reverse_neighbours(graph, degree), F.col("node") == F.col("centre"), "left"
    )
    nodes = nodes.select("node", "vector", all_neighbours.alias("neighbours"))
    return NeighbourGraph(
        vectors, materialize(nodes, "search-graph"), num_nodes, width, num_parts
    )
