"""Tests for nearest-neighbour graph search: recall, exact scores and deterministic tie-breaking."""

import logging
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wagemill.llm.arrays import build_list_array
from wagemill.llm.blocks import streaming_cogroup
from wagemill.llm.graph_search import _score_part, search
from wagemill.llm.neighbour_graph import _update_neighbours, build_graph
from wagemill.llm.recall import recall_from_scores
from wagemill.session import create_small_df


@pytest.fixture(scope="module")
def embeddings(spark):
    schema = StructType.fromDDL("vec_id long, embedding array<float>")
    extra_columns = dict.fromkeys(("node", "vector", "score"), F.lit("extra"))
    return lambda rows: create_small_df(spark, rows, schema).withColumns(extra_columns)


def brute_force_knn(rows, queries, k):
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows])
    for query_id, vector in queries:
        scores = vectors @ np.array(vector)
        order = [i for i in np.lexsort((ids, -scores))[: k + 1] if ids[i] != query_id]
        yield from (
            (query_id, rank + 1, ids[i], scores[i]) for rank, i in enumerate(order[:k])
        )


def test_recall_with_duplicate_vectors_and_unindexed_queries(embeddings):
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(3020, 16)) * rng.uniform(0.7, 1.3, (3020, 1))).astype(
        "f4"
    )
    vectors[:3000:3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    indexed = rows[:3000]
    queries = rows[:3000:20] + rows[3000:]
    graph = build_graph(embeddings(indexed))
    actual = {
        (r.query_id, r.vec_id): r.score
        for r in search(graph, embeddings(queries)).collect()
    }
    expected = {
        (query, vec_id): score
        for query, _, vec_id, score in brute_force_knn(indexed, queries, 20)
    }
    assert graph.rows.count() == 3000 and len(actual) == len(expected)
    assert len(actual.keys() & expected.keys()) >= 0.95 * len(expected)
    assert all(
        actual[pair] == pytest.approx(expected[pair], rel=1e-12)
        for pair in actual.keys() & expected
    )


def test_beam_width_increases_until_min_recall_is_met(embeddings, caplog):
    rows = list(
        enumerate(np.random.default_rng(1).normal(size=(900, 24)).astype("f4").tolist())
    )
    graph = build_graph(embeddings(rows), degree=12, settled_share=0.5)
    with caplog.at_level(logging.INFO, "wagemill.llm.graph_search"):
        result_df = search(
            graph, embeddings(rows[::10]), k=10, width=11, min_recall=0.95
        )
    logged_recalls = [
        r.args[1] for r in caplog.records if r.name == "wagemill.llm.graph_search"
    ]
    expected = {
        (query, vec_id) for query, _, vec_id, _ in brute_force_knn(rows, rows[::10], 10)
    }
    recall = len(
        {(r.query_id, r.vec_id) for r in result_df.collect()} & expected
    ) / len(expected)
    assert logged_recalls[0] < 0.95 <= recall == pytest.approx(logged_recalls[-1])


@pytest.mark.parametrize(
    ("found", "true", "expected"),
    [
        ([9, 5, 5, 5], [9, 5, 5, 5 + 1e-12], 1),
        ([5, 5, 5, 5], [9, 8, 5, 5], 0.5),
        ([9, 7, 6, -1], [9, 8, 7, 6], 0.75),
        ([8, -np.inf, -np.inf], [9, 8, -np.inf], 0.5),
        ([-np.inf], [-np.inf], 1),
    ],
)
def test_recall_treats_only_ties_as_equivalent_and_ignores_empty_ranks(
    found, true, expected
):
    assert (
        recall_from_scores(np.array([found], float), np.array([true], float)).mean
        == expected
    )


def test_skips_invalid_rows_and_breaks_ties_by_lowest_id(embeddings):
    valid_rows = [
        (0, [1.0, 0.0]),
        (-5, [1.0, 0.0]),
        (7, [1.0, 9.0]),
        (20, [-2.0, 2.0**100]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [*valid_rows, (8, [3.0]), valid_rows[0], (7, [5.0, 5.0]), (None, [4.0, 4.0])]
    df = embeddings(rows + list(enumerate(invalid_vectors, start=40)))
    actual = search(build_graph(df), df).collect()
    padded_rows = [*valid_rows, (8, [3.0, 0.0])]
    assert sorted(map(tuple, actual)) == sorted(
        brute_force_knn(padded_rows, padded_rows, 20)
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(embeddings, rows):
    assert search(build_graph(embeddings(rows)), embeddings([(0, [1.0])])).count() == 0


def to_list_array(matrix):
    return build_list_array(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


@pytest.fixture
def peak_megabytes():
    tracemalloc.start()
    yield lambda: tracemalloc.get_traced_memory()[1] / 2**20
    tracemalloc.stop()


def test_cogroup_streams_all_partition_rows_in_bounded_batches(spark):
    def count_rows(buffered, batches):
        sizes = [len(batch) for batch in batches]
        counts = {
            "held": len(buffered),
            "met": sum(sizes),
            "most": max(sizes, default=0),
        }
        yield pa.RecordBatch.from_pylist([counts])

    buffered_df = spark.range(36_001).selectExpr("id", "int(id % 3) AS part")
    streamed_df = spark.range(50_000).selectExpr(
        "string(id) AS name", "int(id % 2) AS part"
    )
    actual = streaming_cogroup(
        buffered_df, streamed_df, 2, count_rows, "held long, met long, most long"
    ).collect()
    assert sorted(row[:2] for row in actual) == [
        (12_000, 0),
        (12_000, 25_000),
        (12_001, 25_000),
    ]
    assert max(row.most for row in actual) <= 10_000


def test_scoring_memory_is_bounded_across_query_batches(peak_megabytes):
    nodes = pa.table(
        {"node": np.arange(500), "vector": to_list_array(np.arange(500.0)[:, None])}
    )
    queries = pa.record_batch(
        {
            "query": np.arange(2000),
            "vector": to_list_array(np.ones((2000, 1))),
            "floor": np.full(2000, 497.0),
            "candidates": to_list_array(np.tile(np.arange(500), (2000, 1))),
        }
    )
    num_results = sum(
        len(batch["beam"].flatten())
        for batch in _score_part(nodes, [queries] * 8, 1, 0)
    )
    assert num_results == 8 * 2000 * 2
    assert peak_megabytes() < 50


def test_neighbour_update_prunes_candidates_incrementally(peak_megabytes):
    def make_adjacency(neighbours):
        rows = np.tile(neighbours, (100, 1))
        return {
            "node": np.arange(100),
            "neighbours": to_list_array(rows),
            "scores": to_list_array(rows / 2),
        }

    graph = pa.table(
        {
            **make_adjacency([10**6, 19_999, 7]),
            "vector": to_list_array(np.ones((100, 1))),
        }
    )
    candidates = (
        pa.record_batch(make_adjacency(np.arange(start, 20_000, 20)))
        for start in range(20)
    )
    (updated,) = _update_neighbours(graph, candidates, degree=4)
    assert updated["neighbours"].to_pylist() == [[10**6, 19_999, 19_998, 19_997]] * 100
    assert updated["gained"].to_pylist() == [2] * 100
    assert peak_megabytes() < 50
