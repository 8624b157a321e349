from cellscope.operators.components import connected_components


def test_chains_cycles_and_repeats(spark):
    chain = [(k, k + 1) for k in range(10, 200)]
    edges = spark.createDataFrame(chain + [(3, 1), (1, 3), (3, 3), (7, 7), (2, None)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**{k: 10 for k in range(10, 201)}, 1: 1, 3: 1}
