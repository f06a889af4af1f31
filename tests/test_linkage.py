"""Connected components over links of any shape."""

from carevault.operators.linkage import connected_components, link_components


def test_a_long_chain_is_one_component(spark):
    links = spark.range(300).selectExpr("id as a", "id + 1 as b")
    assert {tuple(r) for r in link_components(links).collect()} == {(n, 0) for n in range(301)}


def test_nodes_sharing_keys_and_single_nodes(spark):
    edges = spark.createDataFrame([("a", "1"), ("b", "1"), ("b", "2"), ("c", "2"), ("d", "3")], "Id string, key string")
    assert dict(map(tuple, connected_components(edges).collect())) == {"a": "a", "b": "a", "c": "a", "d": "d"}
