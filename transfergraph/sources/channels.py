"""The seven payment-channel feeds: declared schemas, null fills and loaders.

A channel is data, not code: its tag (stored in every edge and hashed into
nothing), the table that carries it, the declared column types, the one
integer column whose nulls the loader fills with 0, the row-id column and the
text amount column.  One generic loader serves all seven feeds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Channel:
    tag: str
    table: str
    columns: tuple[tuple[str, str], ...]
    fill_column: str
    id_column: str
    amount_column: str

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {kind}" for name, kind in self.columns)

    @property
    def column_names(self) -> list[str]:
        return [name for name, _ in self.columns]

    @property
    def int_columns(self) -> list[str]:
        return [name for name, kind in self.columns if kind == "int"]


# Declared feed schemas, in the channel systems' own column order and spelling
# (outgoindid, receiveridenditynumber and drawetaxnumber are spelled so upstream).
INTRABANK = Channel(
    tag="Intrabank",
    table="intrabank",
    columns=(
        ("senderaccountnumber", "int"),
        ("receiveraccountnumber", "int"),
        ("receivermoneytransfertype", "int"),
        ("sendermoneytransfertype", "int"),
        ("receivertaxnumber", "string"),
        ("receiverphone", "string"),
        ("receivername", "string"),
        ("totalamount", "string"),
        ("sendertaxnumber", "string"),
        ("senderphone", "string"),
        ("sendername", "string"),
        ("moneytransferid", "bigint"),
        ("isactive", "int"),
    ),
    fill_column="senderaccountnumber",
    id_column="moneytransferid",
    amount_column="totalamount",
)

KASOUTGOING = Channel(
    tag="Kasoutgoing",
    table="kasoutgoing",
    columns=(
        ("paymentaccountnumber", "int"),
        ("state", "int"),
        ("receiveraccountnumber", "string"),
        ("receiveridentitynumber", "string"),
        ("receivername", "string"),
        ("amount", "string"),
        ("sendername", "string"),
        ("outgoindid", "bigint"),
        ("senderaccountnumber", "string"),
        ("senderidentitynumber", "string"),
    ),
    fill_column="state",
    id_column="outgoindid",
    amount_column="amount",
)

KASINCOMING = Channel(
    tag="Kasincoming",
    table="kasincoming",
    columns=(
        ("paymentaccountnumber", "int"),
        ("state", "int"),
        ("senderaccountnumber", "string"),
        ("senderidentitynumber", "string"),
        ("sendername", "string"),
        ("amount", "string"),
        ("receivername", "string"),
        ("incomingid", "bigint"),
        ("receiveraccountnumber", "string"),
        ("receiveridenditynumber", "string"),
    ),
    fill_column="state",
    id_column="incomingid",
    amount_column="amount",
)

OUTGOINGGOLD = Channel(
    tag="Outgoinggold",
    table="outgoinggold",
    columns=(
        ("senderaccountnumber", "int"),
        ("status", "int"),
        ("receiveraccountnumber", "string"),
        ("receivertaxnumber", "string"),
        ("receivername", "string"),
        ("amount", "string"),
        ("sendername", "string"),
        ("outgoinggoldid", "bigint"),
    ),
    fill_column="status",
    id_column="outgoinggoldid",
    amount_column="amount",
)

INCOMINGGOLD = Channel(
    tag="Incominggold",
    table="incominggold",
    columns=(
        ("paymentaccountnumber", "int"),
        ("status", "int"),
        ("senderaccount", "string"),
        ("sendercustomerid", "string"),
        ("sendertaxnumber", "string"),
        ("sendercustomername", "string"),
        ("amount", "string"),
        ("receivercustomername", "string"),
        ("incominggoldid", "bigint"),
    ),
    fill_column="status",
    id_column="incominggoldid",
    amount_column="amount",
)

CHEQUE = Channel(
    tag="Cheque",
    table="cheque",
    columns=(
        ("chequeid", "bigint"),
        ("accountnumber", "int"),
        ("draweraccountno", "string"),
        ("drawetaxnumber", "string"),
        ("drawername", "string"),
        ("fec", "int"),
        ("amount", "string"),
        ("effectivebid", "string"),
    ),
    fill_column="accountnumber",
    id_column="chequeid",
    amount_column="amount",
)

MONEYGRAM = Channel(
    tag="Moneygram",
    table="moneygram",
    columns=(
        ("producttype", "string"),
        ("receiverid", "int"),
        ("receiveraccountnumber", "int"),
        ("receiverfirstname", "string"),
        ("receiverlastname", "string"),
        ("senderid", "int"),
        ("senderaccountnumber", "int"),
        ("senderfirstname", "string"),
        ("senderlastname", "string"),
        ("transactiondate", "string"),
        ("amount", "string"),
        ("sendcurrency", "string"),
        ("trandate", "string"),
        ("effectivebid", "string"),
        ("feccode", "string"),
        ("transactionid", "bigint"),
    ),
    fill_column="receiverid",
    id_column="transactionid",
    amount_column="amount",
)

ALL_CHANNELS: tuple[Channel, ...] = (
    INTRABANK,
    KASOUTGOING,
    KASINCOMING,
    OUTGOINGGOLD,
    INCOMINGGOLD,
    CHEQUE,
    MONEYGRAM,
)
CHANNELS_BY_TAG = {c.tag: c for c in ALL_CHANNELS}


def feed_path(feed_dir: str, channel: Channel) -> str:
    """Location of a channel's parquet feed inside a feed folder."""
    return f"{feed_dir.rstrip('/')}/{channel.table}.parquet"


def bind_schema(raw: DataFrame, channel: Channel) -> DataFrame:
    """Bind a raw feed to the declared schema by column name.

    Columns not declared are dropped; a declared column missing from the input
    fails the job at analysis time instead of producing rows.
    """
    return raw.select(*[F.col(name).cast(kind).alias(name) for name, kind in channel.columns])


def fill_defaults(df: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """Replace nulls by 0 in the chosen integer columns; other columns are untouched."""
    return df.fillna(0, subset=list(columns))


def read_feed(spark: SparkSession, source: str | DataFrame, channel: Channel) -> DataFrame:
    """Load one channel feed with its declared schema and its one null fill.

    ``source`` is a parquet path, a catalog table name, or a DataFrame the caller
    already holds (for example the result of a SQL query).
    """
    if isinstance(source, DataFrame):
        raw = source
    elif "/" in source or source.endswith(".parquet"):
        raw = spark.read.parquet(source)
    else:
        raw = spark.table(source)
    return fill_defaults(bind_schema(raw, channel), [channel.fill_column])


def load_channel(spark: SparkSession, feed_dir: str, channel: Channel) -> DataFrame:
    """Load a channel from ``<feed_dir>/<table>.parquet``."""
    return read_feed(spark, feed_path(feed_dir, channel), channel)
