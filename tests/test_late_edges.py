"""Late edges do not depend on the order of deliveries, batch boundaries or restarts."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from transfergraph import jobs
from transfergraph.operators import deliveries
from transfergraph.operators.transfers import valid_edges
from transfergraph.sources.channels import load_channel
from transfergraph.streaming.late_edges import stream_late_edges


def plain_late_edges(spark, feeds):
    """Every delivered row against the latest time of smaller delivery numbers."""
    rows = deliveries.delivered_versions(load_channel(spark, feeds, deliveries.INTRABANK_DAILY)).collect()
    marks, latest = {}, None
    for number in sorted({r["deliveryno"] for r in rows}):
        marks[number] = latest and latest - timedelta(days=7)
        latest = max([t for r in rows if r["deliveryno"] == number and (t := r["transfertime"])] + ([latest] if latest else []), default=None)
    first = {}
    for r in rows:
        first[r["resourceid"]] = min(first.get(r["resourceid"], r["deliveryno"]), r["deliveryno"])
    return sorted(
        repr((*[r[c] for c in ("sourceid", "targetid", "weight", "resource", "resourceid", "transfertime", "deliveryno")], mark, first[r["resourceid"]] < r["deliveryno"]))
        for r in rows
        if r["sourceid"] and r["targetid"] and r["transfertime"] and (mark := marks[r["deliveryno"]]) and r["transfertime"] < mark
    )


@pytest.mark.parametrize("order", [[3, 0, 2, 1]])
def test_late_edges_in_any_order(spark, data_dir, tmp_path, order):
    feeds = f"{data_dir}/sf0.001"
    want = plain_late_edges(spark, feeds)
    assert want and any("True" in row for row in want)
    assert sorted(repr(tuple(r)) for r in jobs.stream_intrabank_edges_late(spark, feeds).collect()) == want

    table = pq.read_table(f"{feeds}/intrabankdaily.parquet").sort_by("deliveryno")
    step = -(-table.num_rows // len(order))
    arrivals = tmp_path / "arrivals"
    arrivals.mkdir()
    for part in order:
        # a stop after every delivery, and a restart with the next
        pq.write_table(table.slice(part * step, step), f"{arrivals}/intrabankdaily-{part}.parquet")
        late = stream_late_edges(spark, f"{arrivals}/*.parquet", f"{tmp_path}/late")
    assert sorted(repr(tuple(r)) for r in late.collect()) == want
    again = stream_late_edges(spark, f"{arrivals}/*.parquet", f"{tmp_path}/late")
    assert again.count() == len(want)
