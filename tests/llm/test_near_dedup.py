"""Tests for HyperMinHash estimates, connected components, and near-duplicate clustering against brute force."""

import random
from itertools import combinations, groupby, pairwise
from operator import itemgetter

import numpy as np
import pytest

from skyledger.llm import hyperminhash, near_dedup
from skyledger.llm.components import connected_components
from skyledger.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from skyledger.llm.queries import hyperminhash_near_dedup
from skyledger.llm.shuffles import intermediate_tables
from skyledger.llm.tables import read_documents
from tests.llm.corpora import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, TextGenerator
from tests.support import collect_sorted_rows


def find_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}


def brute_force(rows: list[tuple], shingle_size: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in sorted(rows):
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    pairs = combinations([doc_id for doc_id in shingles if shingles[doc_id]], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]
    roots = find_connected_components(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in shingles
    ]


def simulate_jaccard_estimates(
    n_shared: int, n_unique: int, n_trials: int
) -> np.ndarray:
    hashes = np.random.default_rng(0).integers(
        2**64, size=(n_trials, n_shared + 2 * n_unique), dtype=np.uint64
    )
    left, right = (
        hyperminhash.sketch(list(part))
        for part in (hashes[:, : n_shared + n_unique], hashes[:, n_unique:])
    )
    return hyperminhash.estimate_jaccard(
        left, right, *np.full((2, n_trials), n_shared + n_unique)
    )[0]


@pytest.mark.parametrize(("shared", "own"), [(8, 1), (400, 50), (5000, 5000)])
def test_jaccard_estimate_is_unbiased(shared, own):
    assert simulate_jaccard_estimates(shared, own, 200).mean() == pytest.approx(
        shared / (shared + 2 * own), abs=0.01
    )


def test_jaccard_estimate_corrects_for_hash_collisions():
    bias = hyperminhash.expected_collisions(1000, 1000) / hyperminhash.BUCKETS
    assert abs(simulate_jaccard_estimates(0, 1000, 4000).mean()) < bias / 5


@pytest.mark.parametrize("own", [1, 20, 300])
def test_pairs_at_threshold_share_lsh_band_and_pass_prefilter(own):
    hashes = np.random.default_rng(own).integers(
        2**64, size=(1500, 10 * own), dtype=np.uint64
    )
    left, right = (
        hyperminhash.sketch(list(part)) for part in (hashes[:, :-own], hashes[:, own:])
    )
    left_keys, right_keys = (
        hyperminhash.band_keys(side, hyperminhash.choose_band_width(0.8))
        for side in (left, right)
    )
    assert (left_keys == right_keys).any(axis=1).all()
    assert hyperminhash.may_reach_threshold(
        *hyperminhash.estimate_jaccard(left, right, *np.full((2, 1500), 9 * own)), 0.8
    ).all()


def test_connected_components_converge_when_split_across_tasks(spark, table):
    nodes = random.Random(0).sample(range(-1000, 1000), 500)
    chain_edges = pairwise(nodes[:200])
    star_edges = [(nodes[200], node) for node in nodes[200:480]]
    edges = [*chain_edges, *star_edges, *zip(nodes[480::2], nodes[481::2])]
    with intermediate_tables(spark) as store:
        edges_df = store(table(edges * 2, "node long, parent long").repartition(16))
        actual = collect_sorted_rows(
            connected_components(edges_df, store, links_per_task=24)
        )
    assert actual == sorted(
        (node, root)
        for node, root in find_connected_components(nodes, edges).items()
        if node != root
    )


@pytest.mark.parametrize("leaders", [3, 0])
def test_clusters_match_brute_force_on_small_tiles_with_or_without_leaders(
    table, monkeypatch, leaders
):
    monkeypatch.setattr(near_dedup, "_LEADERS", leaders)
    generator = TextGenerator(9)
    original = generator.words(200)
    edit_chain = [generator.words(120)]
    words = generator.words(14).split()
    for _ in range(15):
        edit_chain.append(generator.edited(edit_chain[-1], 2))
    variants = [generator.edited(original, i % 9) for i in range(90)]
    boundary_cases = [
        " ".join(words),
        " ".join(words[:-2]),
        " ".join(words[3:]),
        "Two Words",
        "two\twords",
        "TWO",
        "É",
        "é",
    ]
    rows = generator.numbered(
        [*EDGE_CASE_TEXTS * 2, *variants, *edit_chain, *boundary_cases]
    )
    clusters_df = near_duplicate_classes(
        table(rows, DOCUMENTS_SCHEMA),
        SimilarityConfig(tile_nodes=7, block_shingles=600),
    )
    assert collect_sorted_rows(clusters_df) == brute_force(rows, 5)


def test_spreads_probes_across_hot_block_replicas_and_skips_unprobed_blocks(
    spark, table
):
    hot_block = [-3, -2]
    cold_block = [-1]
    unprobed_block = [-5, -4]
    member_rows = [
        (block_id, node)
        for block_id, nodes in enumerate([hot_block, cold_block, unprobed_block])
        for node in nodes
    ]
    probe_rows = [*((0, node) for node in range(1000)), (1, 7)]
    with intermediate_tables(spark) as store:
        input_dfs = (
            table(rows, "home long, node long") for rows in (member_rows, probe_rows)
        )
        assignments = collect_sorted_rows(
            near_dedup._assign_block_groups(
                *input_dfs, SimilarityConfig(tile_nodes=50), store
            )
        )
    comparisons = []
    for _, group_rows in groupby(assignments, itemgetter(0)):
        block_nodes, probe_nodes = (
            [node for *_, node in side]
            for _, side in groupby(group_rows, itemgetter(1))
        )
        assert len(probe_nodes) < 100
        comparisons += [(block_nodes, probe_node) for probe_node in probe_nodes]
    assert sorted(comparisons) == [
        *((hot_block, node) for node in range(1000)),
        (cold_block, 7),
    ]


def test_keeps_one_row_per_cluster_with_duplicate_or_null_ids(table):
    a, b, c = (TextGenerator(seed).words(30) for seed in range(3))
    rows = [
        (1, a),
        (1, a),
        (1, f"{a} end"),
        (1, b),
        (None, b),
        (None, c),
        (7, None),
        (8, None),
    ]
    deduped_rows = collect_sorted_rows(
        drop_near_duplicates(table(rows, DOCUMENTS_SCHEMA))
    )
    assert [doc_id for doc_id, _ in deduped_rows] == [1, 1, 7, 8, None]
    assert {text and text.removesuffix(" end") for _, text in deduped_rows} == {
        a,
        b,
        c,
        None,
    }


def test_query_matches_brute_force(spark, corpus_dir):
    rows = collect_sorted_rows(read_documents(spark, corpus_dir), "doc_id", "text")
    assert collect_sorted_rows(
        hyperminhash_near_dedup(spark, corpus_dir)
    ) == brute_force(rows, 2)
