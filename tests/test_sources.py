"""Feed loading: declared schema by name, the one null fill, failure on a missing column."""

import pytest
from pyspark.errors import AnalysisException

from transfergraph import jobs
from transfergraph.sources.channels import ALL_CHANNELS, INTRABANK, KASOUTGOING, fill_defaults, read_feed


def test_loaders_bind_declared_schema(spark, data_dir):
    for channel in ALL_CHANNELS:
        df = read_feed(spark, f"{data_dir}/sf0.001/{channel.table}.parquet", channel)
        assert df.columns == channel.column_names
        assert df.where(df[channel.fill_column].isNull()).count() == 0


def test_missing_column_fails_and_extra_columns_are_dropped(spark):
    # made-up payment rows for the test
    rows = [(None, None, "1002", "12", "Bo", "8", "Cy", 9, "TR99", "13", "extra")]
    ddl = KASOUTGOING.ddl + ", note string"
    feed = read_feed(spark, spark.createDataFrame(rows, ddl), KASOUTGOING)
    assert feed.columns == KASOUTGOING.column_names
    row = feed.first()
    assert row["state"] == 0 and row["paymentaccountnumber"] is None
    with pytest.raises(AnalysisException):
        read_feed(spark, spark.createDataFrame(rows, ddl).drop("amount"), KASOUTGOING)


def test_filling_twice_is_filling_once(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/odd/intrabank.parquet")
    cols = ["senderaccountnumber", "receiveraccountnumber", "isactive"]
    once = fill_defaults(raw, cols)
    twice = fill_defaults(once, cols)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_intrabank_fill_touches_only_integer_columns(spark, tmp_path):
    # made-up transfer rows for the test
    rows = [(None, 2, None, 1, None, None, None, None, "1", "2", "Al", 5, None), (7, None, 3, None, "4", "5", "Bo", "6", None, None, None, 6, 0)]
    spark.createDataFrame(rows, INTRABANK.ddl).write.parquet(str(tmp_path / "intrabank.parquet"))
    got = sorted(map(tuple, jobs.fill_intrabank_defaults(spark, str(tmp_path)).collect()), key=lambda r: r[11])
    assert got == [
        (0, 2, 0, 1, None, None, None, None, "1", "2", "Al", 5, 0),
        (7, 0, 3, 0, "4", "5", "Bo", "6", None, None, None, 6, 0),
    ]
    loaded = sorted(map(tuple, jobs.load_intrabank(spark, str(tmp_path)).collect()), key=lambda r: r[11])
    assert loaded == [(0, *rows[0][1:]), rows[1]]
