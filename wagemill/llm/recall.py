"""Estimate nearest-neighbour recall against a brute-force search on a sample of the queries.

The query sample is bounded in size and shipped in the task closure. It is scored against all
indexed rows in blocks. A task emits only scores that beat the search's last-ranked result, so the
shuffle size does not grow with the number of tasks.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagemill.llm.neighbour_graph import NeighbourGraph, to_padded_matrix

_ROWS_PER_BATCH = 2048
# Bounds the relative floating-point error from summing the same products in a different order.
_RELATIVE_TOLERANCE = 1e-9


class Recall(NamedTuple):
    """Mean recall over a sample of queries, and its standard error."""

    mean: float
    error: float

    @property
    def lower_bound(self) -> float:
        """Lower confidence bound on overall recall: three standard errors below the mean."""
        return max(self.mean - 3 * self.error, 0)


def _score_tolerance(scores: np.ndarray) -> np.ndarray:
    return _RELATIVE_TOLERANCE * np.abs(np.nan_to_num(scores, neginf=0))


def _top_scores_above_threshold(
    graph: NeighbourGraph, queries: pa.Table, thresholds: np.ndarray, k: int
) -> DataFrame:
    """Return each query's top ``k`` scores above its threshold, excluding self-matches."""
    ids = queries["query_id"].to_numpy()
    dimensions = graph.dimensions
    query_vectors = to_padded_matrix(queries["vector"], dimensions).astype(np.float64)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_scores = np.full((len(ids), k), -np.inf)
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                block = batch.slice(start, _ROWS_PER_BATCH)
                scores = query_vectors @ to_padded_matrix(block["vector"], dimensions).T
                scores[ids[:, None] == block["vec_id"].to_numpy()] = -np.inf
                top_scores = np.partition(np.hstack([top_scores, scores]), -k, axis=1)[
                    :, -k:
                ]
        row, col = np.nonzero(top_scores > thresholds + _score_tolerance(thresholds))
        yield pa.record_batch({"query_id": ids[row], "score": top_scores[row, col]})

    scores = graph.rows.mapInArrow(score_partition, "query_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score")))
    return scores.withColumn("rank", rank).filter(F.col("rank") <= k)


def _score_matrix(ranked: DataFrame, ids: np.ndarray, k: int) -> np.ndarray:
    """Collect a query-by-rank score matrix for the sorted ``ids``, with -inf for missing ranks."""
    selected = ranked.filter(f"query_id IN ({', '.join(map(str, ids))})")
    query_ids, ranks, scores = (
        selected.select("query_id", "rank", "score").toArrow().columns
    )
    matrix = np.full((len(ids), k), -np.inf)
    matrix[np.searchsorted(ids, query_ids.to_numpy()), ranks.to_numpy() - 1] = (
        scores.to_numpy()
    )
    return matrix


def recall_from_scores(retrieved: np.ndarray, ground_truth: np.ndarray) -> Recall:
    """Compute recall from two score matrices with one row per query, in descending score order.

    Results tied with the last true neighbour are interchangeable, but cannot replace a closer one.
    Queries without neighbours are ignored, and recall is 1 if no query has any.
    """
    kth_score = ground_truth[:, -1:]
    low = kth_score - _score_tolerance(kth_score)
    high = kth_score + _score_tolerance(kth_score)
    ties = [
        ((scores >= low) & (scores <= high)).sum(axis=1)
        for scores in (retrieved, ground_truth)
    ]
    hits = (retrieved > high).sum(axis=1) + np.minimum(*ties) * np.isfinite(
        ground_truth[:, -1]
    )
    num_relevant = np.isfinite(ground_truth).sum(axis=1)
    if not num_relevant.any():
        return Recall(1.0, 0.0)
    recalls = hits[num_relevant > 0] / num_relevant[num_relevant > 0]
    return Recall(float(recalls.mean()), float(recalls.std() / np.sqrt(len(recalls))))


def measure_recall(
    graph: NeighbourGraph,
    queries: DataFrame,
    results: DataFrame,
    k: int,
    sample_size: int,
) -> Recall:
    """Estimate the recall of ``results`` on a sample of ``queries`` (``query_id``, ``vector``)."""
    sampled = (
        queries.orderBy(F.xxhash64("query_id"), "query_id").limit(sample_size).toArrow()
    )
    if not len(sampled):
        return Recall(1.0, 0.0)
    sampled = sampled.sort_by("query_id")
    ids = sampled["query_id"].to_numpy()
    retrieved = _score_matrix(results, ids, k)
    thresholds = retrieved[:, -1:]
    top_scores = _score_matrix(
        _top_scores_above_threshold(graph, sampled, thresholds, k), ids, k
    )
    return recall_from_scores(retrieved, np.maximum(top_scores, thresholds))
