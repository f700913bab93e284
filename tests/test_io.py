"""Readers and writers: round trips through fresh folders."""


from helpers import rows_of
from lakeforge.operators.graph import adjacency_degrees, edges_from_adjacency


def test_adjacency_lines(spark):
    # Made-up adjacency lines: vertex 1 spans two lines, a repeat, a trailing space.
    lines = spark.createDataFrame([("1 2 3 ",), ("1 2",), ("4",), ("2 1",)], "value STRING")
    assert rows_of(adjacency_degrees(lines)) == [(1, 3), (2, 1), (4, 0)]
    assert rows_of(edges_from_adjacency(lines)) == [(1, 2), (1, 2), (1, 3), (2, 1)]
