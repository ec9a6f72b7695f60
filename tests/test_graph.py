"""Connected components, also of long chains."""

from weatherloom.operators.graph import connected_components


def test_chain_ring_and_lone_nodes(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    ring = [(10, 13), (13, 11), (11, 10), (11, 11), (None, 5)]
    nodes = spark.createDataFrame([(i,) for i in [*range(100, 161), 10, 11, 13, 5, None]], "id long")
    edges = spark.createDataFrame(chain + ring, "src long, dst long")
    got = {r["id"]: (r["component_id"], r["component_size"])
           for r in connected_components(nodes, edges).collect()}
    assert got == {i: (100, 61) for i in range(100, 161)} | {i: (10, 3) for i in (10, 11, 13)} | {
        5: (5, 1)}


def test_no_edges(spark):
    nodes = spark.createDataFrame([(1,), (2,)], "id long")
    edges = spark.createDataFrame([], "src long, dst long")
    assert {tuple(r) for r in connected_components(nodes, edges).collect()} == {(1, 1, 1), (2, 2, 1)}
