"""Connected components: long paths, hubs, separate nodes and odd edges."""

from __future__ import annotations

from opencatalog.operators.graph import connected_components, star_edges


def _components(spark, nodes, edges, kind="bigint"):
    n = spark.createDataFrame([(x,) for x in nodes], f"node {kind}")
    e = spark.createDataFrame(edges, f"src {kind}, dst {kind}")
    return {r.node: (r.component_id, r.component_size) for r in connected_components(n, e).collect()}


def test_path_longer_than_a_thousand_nodes(spark):
    n = 1500
    got = _components(spark, range(n), [(i, i + 1) for i in range(n - 1)])
    assert set(got.values()) == {(0, n)}


def test_hub_single_nodes_repeats_and_loops(spark):
    edges = [(50, i) for i in range(10, 40)] + [(50, 10), (7, 7), (3, 2), (2, 3), (None, 1)]
    got = _components(spark, [1, 2, 3, 7, 50, *range(10, 40)], edges)
    assert got[50] == got[39] == (10, 31)
    assert got[2] == got[3] == (2, 2)
    assert got[7] == (7, 1) and got[1] == (1, 1)


def test_no_edges(spark):
    assert _components(spark, ["b", "a"], [], "string") == {"a": ("a", 1), "b": ("b", 1)}


def test_no_side_of_the_graph_is_broadcast(spark):
    nodes = spark.createDataFrame([(1,), (2,)], "node bigint")
    edges = spark.createDataFrame([(1, 2)], "src bigint, dst bigint")
    for df in (connected_components(nodes, edges), star_edges(edges, "src", "dst")):
        assert "Broadcast" not in df._jdf.queryExecution().executedPlan().toString()
