import re
from random import Random
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pytest
import xxhash

from pulselake.llm import vantage
from pulselake.llm.components import EDGE_SCHEMA, find_connected_components
from pulselake.llm.fingerprint_links import build_fingerprint_edges
from pulselake.llm.queries import simhash_groups
from pulselake.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    sort_rows,
    random_text,
    read_parquet_rows,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase)),
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left].update(components[right])
            components.update(dict.fromkeys(components[right], components[left]))
    return components


def pairs_within_hamming_radius(values, radius: int = 4) -> set[tuple[int, int]]:
    return {
        (a, b)
        for a in values
        for b in values
        if a < b and (a ^ b).bit_count() <= radius
    }


def make_clustered_fingerprints() -> list[int]:
    """Generate random fingerprints, chains with steps at or just beyond the Hamming radius, and one dense cluster."""
    rng = Random(5)

    def flip_random_bits(value: int, bit_count: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(63), bit_count))

    values = [rng.getrandbits(63) for _ in range(500)]
    for _ in range(700):
        values.append(flip_random_bits(rng.choice(values), rng.choice([4, 4, 5])))
    return sorted(
        {*values, *(flip_random_bits(values[0], rng.randint(1, 5)) for _ in range(600))}
    )


@pytest.mark.parametrize("radius", [0, 1, 4, 7])
def test_vp_tree_pairs_match_brute_force(radius):
    values = make_clustered_fingerprints()
    blocks = vantage.find_near_pairs(
        np.array(values, np.uint64), np.array([], np.uint64), radius
    )
    assert {
        tuple(sorted(pair)) for block in blocks for pair in block.T.tolist()
    } == pairs_within_hamming_radius(values, radius)


def test_triangle_inequality_prunes_most_comparisons():
    values = np.random.default_rng(0).integers(2**64, size=20_000, dtype=np.uint64)
    splits = vantage.fit_splits(values, 32)
    leaves = vantage.route_to_leaves(
        values, values[:0], 4, lambda branch: splits.get(branch.node)
    )
    assert (
        sum(
            len(primary) * (len(primary) + len(replicas))
            for _, primary, replicas in leaves
        )
        < 0.25 * len(values) ** 2 / 2
    )


@pytest.mark.parametrize("zone_bits", [0, 2, None])
def test_partitioned_edge_search_preserves_connected_components(spark, zone_bits):
    values = make_clustered_fingerprints()
    fingerprints_df = table(
        spark, "fingerprint long", [(value,) for value in values * 2]
    )
    edges = collect_sorted_tuples(
        build_fingerprint_edges(
            fingerprints_df, max_distance=4, task_rows=100, zone_bits=zone_bits
        )
    )
    assert connected_components(values, edges) == connected_components(
        values, pairs_within_hamming_radius(values)
    )


def test_connected_components_handles_graph_too_large_for_one_task(spark):
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(-1, -n) for n in range(2, 150)]
        + [(500, 501), (501, 500), (7, 7)]
    )
    roots = dict(
        collect_sorted_tuples(
            find_connected_components(table(spark, EDGE_SCHEMA, edges), 40)
        )
    )
    nodes = {node for edge in edges for node in edge}
    assert connected_components(nodes, roots.items()) == connected_components(
        nodes, edges
    )
    assert len({roots.get(node, node) for node in nodes}) == 3


def test_simhash_groups_match_brute_force(spark, tiny):
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in read_parquet_rows(tiny, "documents")
    }
    components = connected_components(
        fingerprints.values(), pairs_within_hamming_radius(set(fingerprints.values()))
    )
    expected = [
        (
            doc_id,
            f"{value:016x}",
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in components[value]
            ),
        )
        for doc_id, value in fingerprints.items()
    ]
    assert collect_sorted_tuples(simhash_groups(spark, tiny)) == sort_rows(expected)


def test_near_duplicate_grouping_handles_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (9, EDGE_CASE_DOCUMENTS[9][1] + " more"),
        (10, "One  TWO"),
        (11, "one\x0btwo"),
    ]
    expected_group_ids = [1, 1, 1, 4, 4, 5, 5, None, 1, 7, -8, 7, 10, 10]
    result = find_near_duplicate_groups(
        with_conflicting_columns(make_documents_df(spark, rows))
    ).collect()
    assert sort_rows(
        (doc_id, value % 2**64, group_id) for doc_id, value, group_id in result
    ) == sort_rows(
        (doc_id, reference_simhash(text), group_id)
        for (doc_id, text), group_id in zip(rows, expected_group_ids)
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark,
            EDGE_CASE_DOCUMENTS + [(n, random_text(0, 50)) for n in range(20, 220)],
        )
    )
    expected = [EDGE_CASE_DOCUMENTS[n] for n in (0, 3, 5, 6, 7, 9, 10)] + [
        (20, random_text(0, 50))
    ]
    assert collect_sorted_tuples(
        drop_near_duplicates(docs_df)
    ) == collect_sorted_tuples(
        with_conflicting_columns(make_documents_df(spark, expected))
    )


def test_empty_input_produces_no_groups(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).count() == 0
