"""The three gold tables and the quarantine table for rejected rows."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from barflow.functions.times import MARKET_ZONE
from barflow.schemas import (
    CLUSTER_ORDER,
    GOLD_TABLES,
    MAX_SYMBOL_LENGTH,
    REQUIRED_COLUMNS,
    SILVER,
    STATE_TRACKS,
    UPDATE_KEY,
    GoldTable,
    with_hour_partition,
)
from barflow.sources.endpoints import Endpoint
from barflow.sources.partitions import RowCounts
from barflow.sources.scratch import checkpointed
from barflow.sources.tables import Table, table_class

REJECTS_TABLE_NAME = "rejected_rows"

_REJECTS_SCHEMA = StructType([StructField("reason", StringType()), *SILVER])
_SQL_TYPES = {
    "timestamp_ntz": "TIMESTAMP",
    "string": "VARCHAR",
    "double": "DOUBLE PRECISION",
}


@dataclass(frozen=True)
class AppendOnlyTable:
    """An existing external table whose connector supports reads and appends but not updates."""

    spark: SparkSession
    endpoint: Endpoint
    schema: StructType

    def read(self) -> DataFrame:
        """Read the table and cast it to the declared schema."""
        return self.endpoint.read(self.spark).to(self.schema)

    def load_partitions(self, df: DataFrame, row_counts: RowCounts) -> int:
        """Append rows with new keys and return their count. Scans only the time range of ``df``."""
        if not any(row_counts.values()):
            return 0
        bounds = df.agg(
            *[agg_fn("event_time").cast("string") for agg_fn in (F.min, F.max)]
        ).first()
        min_time, max_time = [F.lit(bound).cast("timestamp_ntz") for bound in bounds]
        existing_df = self.read().filter(
            F.col("event_time").between(min_time, max_time)
        )
        new_df = df.join(
            existing_df.select(*UPDATE_KEY).distinct(), list(UPDATE_KEY), "left_anti"
        )
        # Checkpoint first, because the append changes the result of the anti join.
        inserts_df = checkpointed(new_df.select(*self.schema.names))
        self.endpoint.append(inserts_df)
        return inserts_df.count()


@dataclass(frozen=True)
class Warehouse:
    """The gold layer's tables and the time zone of their local timestamps."""

    tables: Mapping[str, Table | AppendOnlyTable]
    rejects: Table
    zone: str = MARKET_ZONE

    def read(self, table: GoldTable) -> DataFrame:
        """Read a gold table."""
        return self.tables[table.name].read()

    def target(self, name: str) -> Table | AppendOnlyTable:
        """Return the named gold table, or the quarantine table for ``REJECTS_TABLE_NAME``."""
        return self.rejects if name == REJECTS_TABLE_NAME else self.tables[name]


def lake_warehouse(
    spark: SparkSession, path: str, zone: str = MARKET_ZONE, format: str = "parquet"
) -> Warehouse:
    """Build a file-based warehouse under ``path``, partitioned by hour for hourly overwrites."""
    tables = {
        table.name: table_class(format)(
            spark,
            f"{path}/{table.name}",
            with_hour_partition(table.schema),
            sort_by=CLUSTER_ORDER if table.clustered else (),
            format=format,
        )
        for table in GOLD_TABLES
    }
    return Warehouse(
        tables, Table(spark, f"{path}/{REJECTS_TABLE_NAME}", _REJECTS_SCHEMA), zone
    )


def connector_warehouse(
    spark: SparkSession, database: Endpoint, rejects_path: str, zone: str = MARKET_ZONE
) -> Warehouse:
    """Build a warehouse on an external database. Loads insert new keys and never truncate."""
    tables = {
        table.name: AppendOnlyTable(spark, database.table(table.name), table.schema)
        for table in GOLD_TABLES
    }
    return Warehouse(tables, Table(spark, rejects_path, _REJECTS_SCHEMA), zone)


def build_create_table_sql(table: GoldTable, with_clustering: bool = False) -> str:
    """Build the DDL for a gold table in an external database, including key constraints.

    The trade table has no foreign key because its open updates have no row in the state table.
    """
    key_cols = f"({', '.join(UPDATE_KEY)})"
    lines = [*map(_column_definition, table.schema), f"PRIMARY KEY {key_cols}"]
    if table.closed_only and table is not STATE_TRACKS:
        lines.append(
            f"FOREIGN KEY {key_cols} REFERENCES {STATE_TRACKS.name} {key_cols}"
        )
    body = ",\n".join(f"    {line}" for line in lines)
    statement = f"CREATE TABLE IF NOT EXISTS {table.name} (\n{body}\n)"
    if with_clustering and table.clustered:
        statement += f" CLUSTER BY ({', '.join(CLUSTER_ORDER)})"
    return f"{statement};"


def _column_definition(column: StructField) -> str:
    spark_type = column.dataType.simpleString()
    length = f"({MAX_SYMBOL_LENGTH})" if column.name == "symbol" else ""
    not_null = " NOT NULL" if column.name in REQUIRED_COLUMNS else ""
    return f"{column.name} {_SQL_TYPES.get(spark_type, spark_type.upper())}{length}{not_null}"
