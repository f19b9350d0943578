"""Connected components of made-up links."""

from riskframe.operators.components import connected_components


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 100), (7, 3), (50, 51)], "a int, b int")
    assert {r.node: r.component for r in connected_components(links).collect()} == {
        **{i: 0 for i in range(41)}, 50: 50, 51: 50}
