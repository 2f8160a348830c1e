"""Expose stored events as a catalog table for SQL users, with statistics for the optimizer."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from daybook.functions.calendar import to_micros
from daybook.schema import EVENT_COLUMNS, EVENT_SCHEMA
from daybook.session import create_small_df
from daybook.sources.files import Folder
from daybook.sources.store import Snapshot
from daybook.sources.tables import LIVE_EVENTS

# Table property recording the snapshot version that the statistics were computed for.
ANALYSED_VERSION_PROPERTY = "daybook.analysedVersion"

STATISTICS_SCHEMA = "column_name string, row_count bigint, num_nulls bigint, min_value bigint, max_value bigint"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition_clause(folder: str) -> str:
    """Convert a path like ``a=1/b=2`` to ``PARTITION (a='1', b='2')``, sorted by column name."""
    parts = sorted(part.split("=") for part in folder.split("/"))
    return f"PARTITION ({', '.join(f'{name}={_quote_sql_string(value)}' for name, value in parts)})"


def _describe(spark: SparkSession, target: str) -> dict[str, str]:
    return {
        row[0]: row[1] for row in spark.sql(f"DESCRIBE EXTENDED {target}").collect()
    }


def register_events(snapshot: Snapshot, table_name: str) -> None:
    """Register the snapshot's events as the external table ``table_name`` without copying data.

    Each committed directory becomes a partition, one per day and write. Calling this again after
    later commits only adds new partitions and drops stale ones from the catalog.
    """
    spark = snapshot.root.spark
    location = snapshot.root.child(LIVE_EVENTS.name).qualified()
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({EVENT_SCHEMA.toDDL()}, event_date DATE, write_id STRING) "
        f"USING parquet PARTITIONED BY (event_date, write_id) LOCATION {_quote_sql_string(location.path)}"
    )
    metadata = _describe(spark, table_name)
    if (
        metadata.get("Type") != "EXTERNAL"
        or Folder(spark, metadata["Location"]).qualified() != location
    ):
        raise ValueError(f"the name {table_name} is taken by another table")
    catalog_partitions = {
        _partition_clause(row[0])
        for row in spark.sql(f"SHOW PARTITIONS {table_name}").collect()
    }
    snapshot_partitions = {
        _partition_clause(folder): location.child(folder).path
        for folder in snapshot.folders_of(LIVE_EVENTS)
    }
    if stale_partitions := catalog_partitions - snapshot_partitions.keys():
        spark.sql(f"ALTER TABLE {table_name} DROP {', '.join(stale_partitions)}")
    if new_partitions := snapshot_partitions.keys() - catalog_partitions:
        clauses = (
            f"{clause} LOCATION {_quote_sql_string(snapshot_partitions[clause])}"
            for clause in new_partitions
        )
        spark.sql(f"ALTER TABLE {table_name} ADD {' '.join(clauses)}")


def refresh_statistics(snapshot: Snapshot, table_name: str) -> None:
    """Register the events as ``table_name`` and recompute its table and column statistics."""
    spark = snapshot.root.spark
    register_events(snapshot, table_name)
    spark.sql(
        f"ANALYZE TABLE {table_name} COMPUTE STATISTICS FOR COLUMNS {', '.join(EVENT_COLUMNS)}"
    )
    spark.sql(
        f"ALTER TABLE {table_name} SET TBLPROPERTIES ('{ANALYSED_VERSION_PROPERTY}' = {snapshot.version})"
    )


def has_statistics(snapshot: Snapshot, table_name: str) -> bool:
    """Return whether :func:`refresh_statistics` has completed for this snapshot version."""
    spark = snapshot.root.spark
    if not spark.catalog.tableExists(table_name):
        return False
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {table_name}").collect())
    return properties.get(ANALYSED_VERSION_PROPERTY) == str(snapshot.version)


def _parse_bound(column_stats: dict[str, str], stat_name: str) -> int | None:
    raw_value = column_stats[stat_name]
    if raw_value == "NULL":
        return None
    if column_stats["data_type"] == "timestamp":
        return to_micros(datetime.strptime(raw_value, "%Y-%m-%d %H:%M:%S.%f %z"))
    return int(raw_value)


def read_statistics(
    spark: SparkSession, table_name: str, columns: Sequence[str] = EVENT_COLUMNS
) -> DataFrame:
    """Read column statistics from the catalog without scanning the table.

    Min and max values are reported for integers, and for timestamps as epoch microseconds.
    """

    def build_stats_row(column: str) -> tuple:
        column_stats = _describe(spark, f"{table_name} {column}")
        null_count = int(column_stats["num_nulls"])
        return (
            column,
            row_count,
            null_count,
            _parse_bound(column_stats, "min"),
            _parse_bound(column_stats, "max"),
        )

    row_count = int(
        _describe(spark, table_name)["Statistics"]
        .rpartition(", ")[2]
        .removesuffix(" rows")
    )
    return create_small_df(spark, STATISTICS_SCHEMA, map(build_stats_row, columns))
