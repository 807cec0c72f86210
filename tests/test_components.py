from objlog.operators.components import connected_components


def test_chain_pair_and_single_node(spark):
    edges = [(i, i + 1) for i in range(200)] + [(900, 901), (901, 900), (950, 950), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {**dict.fromkeys(range(201), 0), 900: 900, 901: 900, 950: 950}
