"""Tests for the distributed union-find against connected components computed in plain Python."""

import random
from itertools import pairwise

from shelftalk.llm.union_find import UnionFind
from tests.llm import corpus


def test_root_is_smallest_node_for_paths_stars_and_incremental_unions(spark):
    rng = random.Random(6)
    initial_edges = [
        *pairwise(range(20)),
        *pairwise(rng.sample(range(20, 50), 30)),
        *((99, leaf) for leaf in range(60, 99)),
    ]
    new_edges = [(19, 49), (55, 55), (57, 56), (57, 56)]
    union_find = UnionFind()
    for edges in (initial_edges, new_edges):
        union_find.union(spark.createDataFrame(edges, "a long, b long"))
    expected = {
        node: min(members)
        for node, members in corpus.connected_components(
            range(101), initial_edges + new_edges
        ).items()
    }
    assert dict(union_find.find(spark.range(101), "id").collect()) == expected


def test_large_root_table_is_not_broadcast(spark, capsys):
    nodes_df = spark.range(40_000)
    roots_df = (
        UnionFind()
        .union(nodes_df.selectExpr("id AS a", "id - id % 4 AS b"))
        .find(nodes_df, "id")
    )
    roots_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert dict(roots_df.collect()) == {node: node - node % 4 for node in range(40_000)}
