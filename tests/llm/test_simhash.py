"""SimHash groups match a brute-force pairwise comparison of fingerprints."""

import random
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.types import StructType

from tests.llm.corpora import ascii_lower, assert_rows_equal, random_text, split_words
from wagemill.llm import queries
from wagemill.llm.components import connected_components
from wagemill.llm.hamming_trie import find_hamming_edges
from wagemill.llm.simhash import drop_near_duplicates
from wagemill.session import create_small_df


def reference_simhash(text):
    words = split_words(ascii_lower(text))
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[start : start + 3]).encode(), 42)
        for start in starts
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_close_pairs(values, max_distance):
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_fingerprints_and_groups_match_reference_for_edge_cases(
    spark, odd_folder, odd_rows
):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text, _ in odd_rows]
    values = {value for _, value in fingerprints}
    groups = reference_components(values, brute_force_close_pairs(values, 2))

    def get_group_id(value):
        return min(
            (i for i, v in fingerprints if v in groups[value] and i is not None),
            default=None,
        )

    expected = (
        (doc_id, f"{value:016x}", get_group_id(value)) for doc_id, value in fingerprints
    )
    assert_rows_equal(queries.simhash_groups(spark, odd_folder), expected)


def test_empty_input_returns_no_rows(spark, empty_folder):
    assert queries.simhash_groups(spark, empty_folder).count() == 0


@pytest.mark.parametrize(("budget", "task_values"), [(1, 1000), (2, 100), (3, 1000)])
def test_trie_components_match_brute_force_in_dense_clusters(
    spark, budget, task_values
):
    rng = random.Random(budget)
    values = [rng.getrandbits(64) for _ in range(3)]
    for _ in range(350):
        flipped_bits = rng.sample(range(64), rng.randint(1, budget + 1))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    values = {value - 2**63 for value in values}
    values_df = create_small_df(
        spark, [(value,) for value in values], StructType.fromDDL("value long")
    )
    edges = find_hamming_edges(values_df, budget, task_values).collect()
    assert reference_components(values, edges) == reference_components(
        values, brute_force_close_pairs(values, budget)
    )


def test_component_root_is_minimum_node_for_chain_and_star(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *((200, leaf) for leaf in range(100, 120)), (7, 7)]
    roots_df = connected_components(
        create_small_df(spark, edges, StructType.fromDDL("a long, b long"))
    )
    star_roots = [(node, 100) for node in (*range(101, 120), 200)]
    assert_rows_equal(roots_df, [*((node, 0) for node in range(1, 40)), *star_roots])


def test_keeps_one_row_per_near_duplicate_group(documents):
    rng = random.Random(6)
    text, second_text, third_text = (random_text(rng, 3000) for _ in range(3))
    assert (
        0
        <= (reference_simhash(text) ^ reference_simhash(f"{text} more")).bit_count()
        <= 2
    )
    rows = [
        (None, text),
        (4, text),
        (4, text),
        (9, f"{text} more"),
        (4, second_text),
        (None, third_text),
    ]
    docs_df = documents(rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows_equal(
        deduped_df.select("doc_id", "text"),
        [(4, text), (4, second_text), (None, third_text)],
    )
