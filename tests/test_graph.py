"""Components of long chains, hubs and single nodes."""

from trendstar.operators.graph import connected_components


def _labels(spark, nodes, edges):
    n = spark.createDataFrame([(x,) for x in nodes], "node long")
    e = spark.createDataFrame(edges, "src long, dst long")
    return {r.node: r.component for r in connected_components(n, e).collect()}


def test_a_long_chain_is_one_component(spark):
    chain = [(i, i + 1) for i in range(300)]
    assert set(_labels(spark, range(301), chain).values()) == {0}


def test_hub_loops_repeats_and_single_nodes(spark):
    edges = [(9, 1), (9, 2), (9, 3), (9, 3), (4, 4), (7, 6), (None, 5)]
    assert _labels(spark, range(1, 10), edges) == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 6, 8: 8, 9: 1}


def test_no_edges(spark):
    assert _labels(spark, [3], []) == {3: 3}
