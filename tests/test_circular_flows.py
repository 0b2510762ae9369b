"""Circle groups of a small graph worked by hand."""

from transfergraph.operators.circular_flows import circular_flow_groups
from transfergraph.session import Scratch


def test_circles_of_a_small_graph(spark):
    edges = [(1, 2), (1, 2), (2, 1), (2, 3), (3, 1), (3, 4), (1, 4), (5, 6), (7, 7)]
    rows = circular_flow_groups(spark.createDataFrame(edges, "sourceid bigint, targetid bigint")).collect()
    assert sorted(map(tuple, rows)) == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1), (6, 6, 1), (7, 7, 1)]


def test_circles_that_feed_each_other(spark):
    # 1-2 pay into 3-4 by way of 5; only a second round can tell 3-4 apart
    edges = [(1, 2), (2, 1), (2, 5), (5, 3), (3, 4), (4, 3)]
    rows = circular_flow_groups(spark.createDataFrame(edges, "sourceid bigint, targetid bigint")).collect()
    assert sorted(map(tuple, rows)) == [(1, 1, 2), (2, 1, 2), (3, 3, 2), (4, 3, 2), (5, 5, 1)]


def test_long_chains_take_few_steps(spark, monkeypatch):
    written = []
    save = Scratch.save
    monkeypatch.setattr(Scratch, "save", lambda self, df, **metrics: written.append(1) or save(self, df, **metrics))
    loose = [(i, i + 1) for i in range(400)]
    circle = [(i, i + 1) for i in range(1000, 1300)] + [(1300, 1000)]
    # a circle through 2000 and 2001, with a chain back and another that only leads on to the pure circle
    tied = [(2000, 2001), (2001, 2002), (2002, 2003), (2003, 2000), (2001, 2000), (2000, 2010), (2010, 2011), (2011, 1000)]
    rows = circular_flow_groups(spark.createDataFrame(loose + circle + tied, "sourceid bigint, targetid bigint")).collect()
    want = {(i, i, 1) for i in [*range(401), 2010, 2011]} | {(i, 1000, 301) for i in range(1000, 1301)}
    assert {tuple(r) for r in rows} == want | {(i, 2000, 4) for i in range(2000, 2004)} and len(rows) == len(want) + 4
    assert len(written) < 300
