import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from ledgerflow.llm import queries, simhash
from ledgerflow.llm.components import connected_components
from ledgerflow.llm.corpus import read_corpus
from ledgerflow.sources.tables import create_small_dataframe
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import make_edge_case_rows, documents


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[start : start + 3]), 42)
        for start in starts
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def close(fingerprints, radius):
    pairs = combinations(sorted(set(fingerprints)), 2)
    return {(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius}


def brute_force(rows):
    fingerprints = [reference_simhash(row[1]) for row in rows]
    components = reference_connected_components(fingerprints, close(fingerprints, 2))
    doc_ids = {}
    for row, fingerprint in zip(rows, fingerprints):
        doc_ids.setdefault(components[fingerprint], set()).update({row[0]} - {None})
    min_doc_ids = {
        component: min(members, default=None) for component, members in doc_ids.items()
    }
    return [
        (row[0], fingerprint, min_doc_ids[components[fingerprint]])
        for row, fingerprint in zip(rows, fingerprints)
    ]


def test_edge_cases_match_brute_force(spark, without_broadcasts):
    results = simhash.find_near_duplicate_groups(
        documents(spark, make_edge_case_rows())
    ).collect()
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in results
    ]
    assert_same_rows(actual, brute_force(make_edge_case_rows()))


def test_query_matches_brute_force_on_sample(spark, sample_dir):
    expected = brute_force(read_corpus(spark, sample_dir).collect())
    expected_hex = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    ]
    assert_same_rows(
        collect_sorted_rows(queries.simhash_groups(spark, sample_dir)), expected_hex
    )


@pytest.mark.parametrize("radius", [2, 5])
def test_finds_all_pairs_with_small_tile_and_lane_sizes(
    spark, without_broadcasts, radius
):
    rng = random.Random(radius)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(30))]
    for _ in range(600):
        fingerprints.append(rng.choice(fingerprints) ^ 1 << rng.randrange(64))
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = create_small_dataframe(
        spark, zip(signed_fingerprints), "fingerprint bigint"
    )
    pairs = simhash.find_near_duplicate_pairs(
        fingerprints_df, radius, tile_size=4, lane_size=50
    ).collect()
    assert {tuple(sorted(pair)) for pair in pairs} == close(signed_fingerprints, radius)


def test_connected_components_handles_long_chain_and_star_graph(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(300, 400)), (7, 7)]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        create_small_dataframe(spark, edges, "left bigint, right bigint")
    )
    assert collect_sorted_rows(components_df) == sorted(
        item for item in expected.items() if item[0] != item[1]
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    docs_df = documents(spark, make_edge_case_rows())
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    expected = {
        row[:2] for row in brute_force(make_edge_case_rows()) if row[0] == row[2]
    }
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        [
            (row.doc_id, reference_simhash(row.text))
            for row in deduplicated_df.collect()
        ],
        expected,
    )
