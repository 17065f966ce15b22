"""Tests for the LSH forest, its exact search in dense regions, and connected components."""

import random
from itertools import combinations

import pytest

from retailcast.llm.components import connected_components
from retailcast.llm.lsh_forest import (
    LshForest,
    group_near_duplicates,
    prefix_neighbours,
)
from retailcast.llm.prefix_filter import find_cross_component_candidates
from retailcast.llm.queries import near_duplicate_groups
from retailcast.llm.tables import read_documents
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    lower_ascii,
    generate_random_text,
    add_conflicting_columns,
    split_words,
)


def shingles(text: str | None, shingle_size: int) -> set:
    words = split_words(lower_ascii(text))
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def is_similar(left: set, right: set) -> bool:
    overlap = (
        len(left & right) if 5 * min(len(left), len(right)) >= 4 * len(left) else 0
    )
    return overlap > 0 and 100 * overlap >= 80 * (len(left) + len(right) - overlap)


def find_connected_components(edges) -> dict:
    components = {}
    for src, dst in edges:
        if dst not in components.setdefault(src, {src}):
            merged = components[src] | components.get(dst, {dst})
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def cluster_by_brute_force(rows, shingle_size: int) -> dict:
    shingle_sets = [
        (row[0], shingles(row[1], shingle_size)) for row in rows if row[0] is not None
    ]
    return find_connected_components(
        (a, b) for (a, x), (b, y) in combinations(shingle_sets, 2) if is_similar(x, y)
    )


def assert_clusters_match_brute_force(spark, rows, forest: LshForest) -> dict:
    docs = add_conflicting_columns(
        documents(spark, rows), "node", "component", "version", "a", "kept"
    )
    results = group_near_duplicates(docs, forest).collect()
    expected = cluster_by_brute_force(rows, forest.shingle_words)
    assert len(results) == len(rows)
    for row in results:
        assert row.component_id == expected.get(row.doc_id, row.doc_id)
        assert row.n_shingles == len(shingles(row.text, forest.shingle_words))
        assert row.kept == (row.component_id == row.doc_id) and row.node == "mine"
    return expected


def test_sample_document_clusters_match_brute_force(spark, sample_dir):
    expected = cluster_by_brute_force(read_documents(spark, sample_dir).collect(), 2)
    for row in near_duplicate_groups(spark, sample_dir).collect():
        assert row.component_id == expected.get(row.doc_id, row.doc_id)


def test_clustering_handles_edge_cases_chains_long_texts_and_threshold_boundary(spark):
    chain_words = generate_random_text(1, 500).split()
    boundary_words = generate_random_text(2, 104).split()
    long_text = generate_random_text(3, 100_000)
    rows = [
        *EDGE_CASE_ROWS,
        (10, "ONE"),
        (11, "and then a second one"),
        (12, "a row without an id"),
        *((200 - n, " ".join(chain_words[8 * n : 8 * n + 100])) for n in range(50)),
        (20, " ".join(boundary_words)),
        (21, " ".join(boundary_words[:84])),
        (22, " ".join(boundary_words[21:])),
        (30, long_text),
        (31, generate_random_text(4, 5_000) + " " + long_text),
        (32, long_text[:300_000] + generate_random_text(5, 57_000)),
    ]
    cluster_ids = assert_clusters_match_brute_force(spark, rows, LshForest())
    assert [cluster_ids.get(n) for n in (10, 11, 200, 21, 22, 31, 32)] == [
        4,
        7,
        151,
        20,
        None,
        30,
        None,
    ]


def test_dense_region_clusters_match_brute_force(spark):
    rng = random.Random(0)
    base_words = generate_random_text(0, 80).split()

    def generate_variant() -> str:
        words = base_words.copy()
        for i in rng.sample(range(len(words)), rng.randint(3, 7)):
            words[i] = rng.choice(["the", "of", ""])
        return " ".join(words)

    rows = [(n, generate_variant()) for n in range(1200)]
    rows += [(n, rows[0][1]) for n in range(1200, 1500)]
    cluster_ids = assert_clusters_match_brute_force(
        spark, rows, LshForest(shingle_words=2)
    )
    assert 400 < len(cluster_ids) < 1400


def test_search_depth_adapts_to_region_density(spark):
    paths = {1: 0b000, 2: 0b001, 3: 0b010, 4: 1 << 53, 5: 1 << 59}
    rows = [(node, 0, path, 5) for node, path in paths.items()]
    entries = spark.createDataFrame(rows, ["node", "region", "path", "region_size"])
    depths = {
        (row.node, row.other): row.depth
        for row in prefix_neighbours(entries, 2).collect()
    }
    assert len(depths) == 10 and depths[3, 1] == depths[3, 2] == 9
    assert (depths[4, 3], depths[5, 4]) == (1, 0)


def test_prefix_filter_candidates_include_all_similar_cross_component_pairs(spark):
    rng = random.Random(1)
    shingle_sets = [set(rng.sample(range(16), rng.randint(1, 14))) for _ in range(200)]
    rows = [
        (node, node % 7, list(shingle_set))
        for node, shingle_set in enumerate(shingle_sets)
    ]
    nodes_df = spark.createDataFrame(rows, ["node", "component", "shingles"])
    candidates = {
        tuple(row)
        for row in find_cross_component_candidates(nodes_df, 80).distinct().collect()
    }
    cross_pairs = {(a, b) for a, b in combinations(range(200), 2) if a % 7 != b % 7}
    assert (
        set()
        < {
            (a, b)
            for a, b in cross_pairs
            if is_similar(shingle_sets[a], shingle_sets[b])
        }
        <= candidates
        < cross_pairs
    )


@pytest.mark.parametrize("n_partitions", [1, 40])
def test_connected_components_on_path_star_and_random_graphs(spark, n_partitions):
    rng = random.Random(2)
    path = rng.sample(range(3000), 3000)
    edges = [*zip(path, path[1:]), *((4000, leaf) for leaf in range(3500, 4500))]
    edges += [(rng.randrange(-900, 0), rng.randrange(-900, 0)) for _ in range(500)]
    edges_df = spark.createDataFrame(edges, ["a", "b"]).repartition(n_partitions)
    expected = {
        node: root
        for node, root in find_connected_components(edges).items()
        if node != root
    }
    assert dict(connected_components(edges_df).collect()) == expected
