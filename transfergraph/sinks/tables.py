"""Result tables: created when absent, replaced as a whole on every run.

Every write goes to a new version folder below the table's home; then the table is
switched to it in one catalog step.  A reader that planned its query before
the switch finishes with the rows of the older version, whose files stay.
A rerun after a stop or a failure leaves exactly the content of one clean run.

Version folders are named by their time of writing (UTC), so whoever runs the storage can
expire old ones by age; this library never deletes them.
"""

from __future__ import annotations

import logging
import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from transfergraph.session import warehouse_dir

_log = logging.getLogger(__name__)

EDGE_TABLE_DDL = "sourceid bigint, targetid bigint, weight double, resource string, resourceid bigint"
VERTEX_TABLE_DDL = "vertexid bigint, vertexhasaccount int, vertexaccountnumber bigint, vertexname string"
DAILY_TABLE_DDL = f"{EDGE_TABLE_DDL}, isactive int, transfertime timestamp, deliveryno bigint"
COMPONENT_TABLE_DDL = "vertexid bigint, componentid bigint"
RANK_TABLE_DDL = "vertexid bigint, rank double"
HUB_TABLE_DDL = "vertexid bigint, triangles int"
REGISTER_TABLE_DDL = (
    "partyid bigint, numbers array<bigint>, names array<string>, channels array<string>, sent bigint, received bigint"
)


def overwrite_table(df: DataFrame, name: str, ddl: str, location: str | None = None) -> DataFrame:
    """Replace the whole content of table ``name`` with ``df``; return the version written.

    Versions lie below ``location``, by default the table's folder under the session's
    warehouse.  The returned frame keeps reading this version, whatever is written later.
    """
    spark = df.sparkSession
    schema = StructType.fromDDL(ddl)
    written_at = datetime.now(UTC).strftime("%Y%m%dT%H%M%S")
    folder = f"{location or f'{warehouse_dir(spark)}/{name}'}/version-{written_at}-{uuid.uuid4().hex}"
    df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema]).write.parquet(folder)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet LOCATION '{folder}'")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(name)
    return spark.read.schema(schema).parquet(folder)


def save_counted_edges(
    edges: DataFrame, name: str = "graphedge", location: str | None = None
) -> tuple[DataFrame, int]:
    """Replace the edge table; return it with the number of edges, counted while they are written."""
    written = Observation()
    table = overwrite_table(edges.observe(written, F.count(F.lit(1)).alias("n")), name, EDGE_TABLE_DDL, location)
    count = written.get["n"]
    _log.warning("edges written to %s: %d", name, count)
    return table, count


def save_edges(edges: DataFrame, name: str = "graphedge", location: str | None = None) -> DataFrame:
    return save_counted_edges(edges, name, location)[0]


def save_vertices(vertices: DataFrame, name: str = "graphvertex", location: str | None = None) -> DataFrame:
    return overwrite_table(vertices, name, VERTEX_TABLE_DDL, location)


def save_daily_transfers(versions: DataFrame, name: str = "dailytransfer", location: str | None = None) -> DataFrame:
    return overwrite_table(versions, name, DAILY_TABLE_DDL, location)


def save_components(components: DataFrame, name: str = "cc", location: str | None = None) -> DataFrame:
    return overwrite_table(components, name, COMPONENT_TABLE_DDL, location)


def save_ranks(ranks: DataFrame, name: str = "rank", location: str | None = None) -> DataFrame:
    return overwrite_table(ranks, name, RANK_TABLE_DDL, location)


def save_hubs(hubs: DataFrame, name: str = "hub", location: str | None = None) -> DataFrame:
    return overwrite_table(hubs, name, HUB_TABLE_DDL, location)


def save_party_register(register: DataFrame, name: str = "partyregister", location: str | None = None) -> DataFrame:
    return overwrite_table(register, name, REGISTER_TABLE_DDL, location)
