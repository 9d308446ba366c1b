"""Batched greedy beam search over a nearest-neighbour graph.

Each query keeps a beam of the best nodes seen so far. Each hop joins the beam's unvisited nodes to
their neighbours, scores those in the partitions that store them, and adds the best to the beam. A
query converges when a hop adds no new node to the top of its beam. A task holds at most one graph
partition and one batch of queries. Beams are widened until the measured recall meets the target.
"""

import logging
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagemill.folders import materialize
from wagemill.llm.arrays import (
    flatten_lists,
    build_list_array,
    lengths_to_offsets,
    run_start_mask,
    chunk_slices,
)
from wagemill.llm.blocks import part_for_id, streaming_cogroup
from wagemill.llm.neighbour_graph import (
    NeighbourGraph,
    to_padded_matrix,
    select_valid_vectors,
    with_node_part,
)
from wagemill.llm.recall import measure_recall

logger = logging.getLogger(__name__)

_CANDIDATES_PER_BATCH = 1 << 12
_VALUES_PER_BATCH = 1 << 19


def inner_product(left: Column | str, right: Column | str) -> Column:
    """Compute the inner product in double precision, zero-padding the shorter vector."""
    products = F.zip_with(
        left, right, lambda x, y: F.zeroifnull(x.cast("double") * y.cast("double"))
    )
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def _route_candidates(asked: DataFrame, num_parts: int) -> DataFrame:
    """Split each query's ``candidates`` by graph partition, emitting one row per ``part``."""

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = flatten_lists(batch["candidates"])[1]
            lengths = flatten_lists(batch["vector"])[1]
            replicated_sizes = np.minimum(counts, num_parts, dtype=np.int64) * lengths
            for chunk in chunk_slices(counts + replicated_sizes, _VALUES_PER_BATCH):
                nodes, sizes = flatten_lists(batch["candidates"][chunk])
                routing_keys = np.repeat(
                    np.arange(len(sizes)), sizes
                ) * num_parts + part_for_id(nodes, num_parts)
                order = np.argsort(routing_keys, kind="stable")
                group_starts = np.flatnonzero(run_start_mask(routing_keys[order]))
                query_idx, part_ids = np.divmod(
                    routing_keys[order[group_starts]], num_parts
                )
                candidates = build_list_array(
                    nodes[order], np.append(group_starts, len(order))
                )
                queries = batch[chunk].drop_columns("candidates").take(query_idx)
                queries = queries.append_column("candidates", candidates)
                yield queries.append_column("part", pa.array(part_ids, pa.int32()))

    passthrough_ddl = asked.drop("candidates").schema.toDDL()
    return asked.mapInArrow(
        route_batches, f"{passthrough_ddl}, candidates array<long>, part int"
    )


def _score_part(
    held: pa.Table, asked: Iterable[pa.RecordBatch], dimensions: int, entries: int
) -> Iterator[pa.RecordBatch]:
    """Score the candidates stored in one graph partition, in size-bounded batches of queries."""
    held = held.sort_by("node")
    nodes = held["node"].to_numpy()
    vectors = to_padded_matrix(held["vector"], dimensions)
    query_batches = (
        batch[chunk]
        for batch in asked
        for chunk in chunk_slices(
            flatten_lists(batch["candidates"])[1] + entries + dimensions,
            _VALUES_PER_BATCH,
        )
    )
    for queries in query_batches:
        query_vectors = to_padded_matrix(queries["vector"], dimensions).astype(
            np.float64
        )
        candidates, sizes = flatten_lists(queries["candidates"])
        query_idx = np.repeat(np.arange(len(sizes)), sizes)
        node_idx = np.searchsorted(nodes, candidates)
        if entries:
            entry_pairs = np.arange(len(sizes))[:, None] << 32 | np.arange(
                min(entries, len(nodes))
            )
            query_idx, node_idx = np.divmod(
                np.union1d(query_idx << 32 | node_idx, entry_pairs), 1 << 32
            )
        scores = np.empty(len(query_idx))
        for start in range(0, len(query_idx), _CANDIDATES_PER_BATCH):
            chunk = slice(start, start + _CANDIDATES_PER_BATCH)
            scores[chunk] = np.vecdot(
                query_vectors[query_idx[chunk]],
                vectors[node_idx[chunk]].astype(np.float64),
            )
        above_floor = scores > queries["floor"].to_numpy()[query_idx]
        items = pa.StructArray.from_arrays(
            [
                -scores[above_floor],
                nodes[node_idx[above_floor]],
                above_floor[above_floor],
            ],
            ["cost", "node", "fresh"],
        )
        counts = np.bincount(query_idx[above_floor], minlength=len(sizes))
        beams = build_list_array(items, lengths_to_offsets(counts))
        yield pa.record_batch({"query": queries["query"], "beam": beams}).filter(
            counts > 0
        )


def _score_candidates(
    asked: DataFrame, graph: NeighbourGraph, entries: int = 0
) -> DataFrame:
    """Score each query's candidates in the partitions that store their vectors.

    Also scores up to ``entries`` entry points from the partition. Nodes that score above the
    query's ``floor`` are returned as ``beam`` items.
    """
    node_vectors = with_node_part(graph.nodes.select("node", "vector"), graph.parts)
    score_fn = partial(_score_part, dimensions=graph.dimensions, entries=entries)
    schema = "query long, beam array<struct<cost: double, node: long, fresh: boolean>>"
    return streaming_cogroup(node_vectors, asked, graph.parts, score_fn, schema)


def _prune_beams(partial_beams: DataFrame, width: int) -> DataFrame:
    """Merge each query's partial beams, keeping the ``width`` lowest-cost items."""
    beam = F.slice(F.sort_array(F.flatten(F.collect_list("beam"))), 1, width)
    return materialize(partial_beams.groupBy("query").agg(beam.alias("beam")), "beams")


def _init_beams(
    query_vectors: DataFrame, graph: NeighbourGraph, width: int
) -> DataFrame:
    """Seed each beam from one partition, with the query's own node (if any) and other entry points.

    A query that is not indexed is assigned to a non-empty partition by hash.
    """
    part = part_for_id(F.col("node"), graph.parts).cast("int")
    part_index = (F.row_number().over(Window.orderBy("drawn")) - 1).alias("lot")
    non_empty_parts = (
        graph.nodes.select(part.alias("drawn")).distinct().select("drawn", part_index)
    )
    hash_bucket = F.pmod(F.xxhash64("query"), F.lit(max(non_empty_parts.count(), 1)))
    score_requests = (
        query_vectors.join(graph.nodes.select("vector", "node"), "vector", "left")
        .join(non_empty_parts, F.col("lot") == hash_bucket)
        .select(
            "query",
            "vector",
            F.lit(float("-inf")).alias("floor"),
            F.array_compact(F.array("node")).alias("candidates"),
            F.coalesce(part, "drawn").alias("part"),
        )
    )
    return _prune_beams(
        _score_candidates(score_requests, graph, entries=4 * width), width
    )


def _set_unvisited(beams: DataFrame, fresh: bool) -> DataFrame:
    """Mark every beam node as unvisited if ``fresh`` is true, or as visited otherwise."""
    items = F.transform("beam", lambda item: item.withField("fresh", F.lit(fresh)))
    return beams.select("query", items.alias("beam"))


def _expand_beams(
    beams: DataFrame, query_vectors: DataFrame, graph: NeighbourGraph, width: int
) -> DataFrame:
    """Run one hop: score the neighbours of each beam's unvisited nodes and keep the best."""
    unvisited_nodes = F.filter("beam", lambda item: item["fresh"])["node"]
    neighbours = (
        beams.select("query", F.explode(unvisited_nodes).alias("node"))
        .join(graph.nodes.select("node", "neighbours"), "node")
        .groupBy("query")
        .agg(F.flatten(F.collect_list("neighbours")).alias("met"))
    )
    score_floor = F.coalesce(-F.get("beam", width - 1)["cost"], F.lit(float("-inf")))
    candidates = F.array_except("met", F.col("beam.node"))
    score_requests = (
        neighbours.join(beams, "query")
        .join(query_vectors, "query")
        .select(
            "query",
            "vector",
            score_floor.alias("floor"),
            candidates.alias("candidates"),
        )
    )
    scored_candidates = _score_candidates(
        _route_candidates(score_requests, graph.parts), graph
    )
    return _prune_beams(
        _set_unvisited(beams, fresh=False).union(scored_candidates), width
    )


def _expand_until_converged(
    beams: DataFrame,
    query_vectors: DataFrame,
    graph: NeighbourGraph,
    width: int,
    top_n: int,
) -> DataFrame:
    """Expand beams until none has an unvisited node among its ``top_n`` best."""
    is_active = F.exists(F.slice("beam", 1, top_n), lambda item: item["fresh"])
    beams_by_hop = [beams]
    while not (active_beams := beams_by_hop[-1].filter(is_active)).isEmpty():
        beams_by_hop.append(_expand_beams(active_beams, query_vectors, graph, width))
    return reduce(DataFrame.union, beams_by_hop).filter(~is_active)


def _rank_top_k(
    beams: DataFrame,
    queries: DataFrame,
    query_vectors: DataFrame,
    graph: NeighbourGraph,
    k: int,
) -> DataFrame:
    """Resolve each beam's best nodes to the ``k`` nearest rows for every query sharing the beam."""
    # Among duplicate vectors, only those with the smallest ids can be in any query's top k.
    vector_window = Window.partitionBy("vector").orderBy("vec_id")
    indexed_rows = (
        graph.rows.withColumn("copy", F.row_number().over(vector_window))
        .filter(F.col("copy") <= k + 1)
        .select(F.first("vec_id").over(vector_window).alias("node"), "vec_id", "vector")
        .withColumnRenamed("vector", "found")
    )
    scored_candidates = (
        beams.select(
            "query", F.explode(F.slice("beam", 1, k + 1)["node"]).alias("node")
        )
        .join(indexed_rows, "node")
        .join(query_vectors, "query")
        .select("query", "vec_id", inner_product("vector", "found").alias("score"))
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        queries.join(query_vectors, "vector")
        .select("query_id", "query")
        .join(materialize(scored_candidates, "found"), "query")
        .filter("vec_id != query_id")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def search(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 20,
    width: int = 128,
    min_recall: float = 0.9,
    recall_sample_size: int = 512,
) -> DataFrame:
    """Find each query's approximate ``k`` nearest neighbours by maximum inner product.

    Queries have ``vec_id`` and ``embedding`` columns, are filtered by ``select_valid_vectors``, and
    need not be indexed. Returns ``query_id``, a one-based ``rank``, ``vec_id`` and the exact
    ``score``. The row with the query's own id is excluded, ties go to the smaller id, and a query
    gets fewer than ``k`` rows only if fewer are reachable.

    A larger graph needs a wider beam for the same recall, so recall is measured against brute force
    on up to ``recall_sample_size`` queries and logged. Until its lower bound reaches ``min_recall``,
    all queries resume with the beam width doubled. If recall falls short even with beams that could
    hold the whole graph, the graph is disconnected and the results are returned with a warning.
    """
    if not 0 < k < width:
        raise ValueError("k must be positive and less than the width of the beam")
    if not 0 <= min_recall <= 1 or recall_sample_size < 1:
        raise ValueError(
            "the recall must be from 0 to 1, and be measured on at least one query"
        )
    queries = select_valid_vectors(queries).withColumnRenamed("vec_id", "query_id")
    query_vectors = materialize(
        queries.groupBy("vector").agg(F.min("query_id").alias("query")), "probes"
    )
    beams = _init_beams(query_vectors, graph, width)
    top_n = k + 1
    while True:
        beams = _expand_until_converged(beams, query_vectors, graph, width, top_n)
        results = _rank_top_k(beams, queries, query_vectors, graph, k)
        recall = measure_recall(graph, queries, results, k, recall_sample_size)
        logger.info(
            "Recall with beams of %d: %.3f, standard error %.3f", width, *recall
        )
        if recall.lower_bound >= min_recall:
            return results
        if top_n >= graph.size:
            logger.warning(
                "Recall stays at %.3f; build a graph of a higher degree", recall.mean
            )
            return results
        beams = _set_unvisited(beams, fresh=True)
        width = 2 * width
        top_n = 2 * top_n
