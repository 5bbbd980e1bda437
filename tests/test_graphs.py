"""Tests for graph jobs against pure Python implementations, using the input tables and synthetic edge-case graphs."""

import itertools
import random
from collections import Counter

import pytest

from feedloom.operators import graph
from feedloom.operators.cooccurrence import TagSets
from feedloom.plans import common_sql, hashtags, hashtags_sql, text
from tests import brute_force, made_up
from tests.compare import assert_same_rows, query, collect_rows


def query_edges(directory: str, ctes: str) -> dict:
    rows = query(directory, f"WITH {ctes} SELECT * FROM links WHERE tag < partner")
    return {(tag, partner): weight for tag, partner, weight in rows}


def make_edges_df(spark, edges: dict):
    return spark.createDataFrame(
        [(*edge, weight) for edge, weight in edges.items()], ["src", "dst", "weight"]
    )


def make_path_graph(length: int, prefix: str = "n") -> dict:
    return {
        (f"{prefix}{index:04}", f"{prefix}{index + 1:04}"): index + 2
        for index in range(length)
    }


def make_hub_topic_graph(hub_probability: float) -> dict:
    rng, edges = random.Random(2), Counter()
    for _ in range(20_000):
        topic = rng.randrange(8)
        tags = {f"t{topic}-{rng.randrange(25)}" for _ in range(2)} | (
            {"hub"} if rng.random() < hub_probability else set()
        )
        edges.update(itertools.combinations(sorted(tags), 2))
    return dict(edges)


def assert_modularity_near_louvain(edges: dict, community_by_node: dict) -> None:
    intra_community_edges = {
        edge: 1
        for edge in edges
        if community_by_node[edge[0]] == community_by_node[edge[1]]
    }
    assert community_by_node == {
        node: node for node in community_by_node
    } | brute_force.connected_components(intra_community_edges)
    if edges:
        louvain_modularity = brute_force.modularity(edges, brute_force.louvain(edges))
        assert (
            brute_force.modularity(edges, community_by_node)
            >= 0.75 * louvain_modularity
        )


def test_affinity_matches_personalized_pagerank(spark, tables):
    expected = brute_force.personalized_pagerank(
        query_edges(tables, hashtags_sql.COMBINED_LINKS_CTE), "#america"
    )
    result_df = hashtags.hashtag_affinity(spark, tables)
    assert result_df.dtypes == [("tag", "string"), ("score", "double")]
    assert_same_rows(collect_rows(result_df), list(expected.items()))


def test_source_node_without_edges_returns_empty_result(spark, odd_tables):
    assert hashtags.hashtag_affinity(spark, odd_tables, "#unused").isEmpty()
    assert hashtags.hashtag_hops(spark, odd_tables, "#unused").isEmpty()


def test_influence_matches_pagerank(spark, tables):
    reposts = query(
        tables,
        rf"SELECT {common_sql.HANDLES} FROM posts WHERE regexp_matches(data.text, '^RT @\w+:')",
    )
    edges = {
        (handles[0], target)
        for (handles,) in reposts
        for target in handles
        if target != handles[0]
    }
    in_degrees = Counter(target for _, target in edges)
    expected = [
        (handle, in_degrees[handle], score)
        for handle, score in brute_force.pagerank(edges).items()
    ]
    result_df = text.handle_influence(spark, tables)
    assert result_df.dtypes == [
        ("handle", "string"),
        ("mentioned_by", "bigint"),
        ("score", "double"),
    ]
    assert_same_rows(collect_rows(result_df), expected)


def test_communities_are_connected_and_nearly_as_modular_as_louvain(spark, tables):
    edges = query_edges(tables, hashtags_sql.SAMPLED_LINKS_CTE)
    rows = collect_rows(hashtags.hashtag_communities(spark, tables))
    weighted_degrees = [
        (tag, edge_weights.total())
        for tag, edge_weights in brute_force.neighbours(edges).items()
    ]
    assert_same_rows([row[:2] for row in rows], weighted_degrees)
    assert_modularity_near_louvain(
        edges, {tag: community for tag, _, community in rows}
    )


@pytest.mark.parametrize(
    "links",
    [make_hub_topic_graph(1 / 3), make_hub_topic_graph(1), make_path_graph(100)],
    ids=["hub", "only hub", "chain"],
)
def test_community_detection_handles_hub_and_path_graphs(spark, links):
    labeled_df = graph.label_groups_by_min_node(
        graph.detect_communities(make_edges_df(spark, links)), "community"
    )
    assert_modularity_near_louvain(
        links, dict(collect_rows(labeled_df.select("node", "community")))
    )


def test_connected_components_on_long_path_and_star_graphs(spark):
    edges = (
        make_path_graph(1500, "a")
        | make_path_graph(1, "b")
        | {("hub", f"leaf{index}"): 1 for index in range(500)}
    )
    labeled_df = graph.label_groups_by_min_node(
        graph.connected_components(make_edges_df(spark, edges)), "component"
    )
    assert dict(
        collect_rows(labeled_df.select("node", "component"))
    ) == brute_force.connected_components(edges)


def test_shortest_paths_traverse_entire_path_graph(spark):
    edges = make_path_graph(14) | {("n0002", "m"): 1, ("m", "n0004"): 1, ("x", "y"): 1}
    expected = {f"n{hops:04}": (hops, f"n{hops - 1:04}") for hops in range(1, 15)}
    expected |= {"n0000": (0, None), "m": (3, "n0002"), "n0004": (4, "m")}
    rows = collect_rows(graph.shortest_paths(make_edges_df(spark, edges), "n0000"))
    assert_same_rows(rows, [(node, *path) for node, path in expected.items()])


@pytest.mark.parametrize("min_rows", [1, 2, 3])
def test_wide_tag_sets_preserve_all_pairs_and_triples(spark, min_rows):
    rng = random.Random(3)
    widths = [1, 2, 3, 3, 4] * 20 + [12, 12, 15, 20, 30]
    tag_lists = [
        sorted(f"#t{tag_id}" for tag_id in rng.sample(range(8 + 2 * width), width))
        for width in widths
    ]
    tag_lists += [tag_lists[-3], sorted(f"#once{tag_id}" for tag_id in range(60))]
    posts_df = made_up.make_dataframe(
        spark, "posts", [made_up.make_post(" ".join(tags)) for tags in tag_lists]
    )
    tag_sets = TagSets(posts_df, wide_set=4)
    pairs_df = tag_sets.pairs(min_rows)
    for size, result_df in ((2, pairs_df), (3, tag_sets.triples(pairs_df, min_rows))):
        counts = Counter(
            itemset
            for tags in tag_lists
            for itemset in itertools.combinations(tags, size)
        )
        assert_same_rows(
            collect_rows(result_df),
            [
                (*itemset, count)
                for itemset, count in counts.items()
                if count >= min_rows
            ],
        )
