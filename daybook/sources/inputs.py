"""Typed readers for an input folder, in which each table is a file or folder ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from daybook import schema
from daybook.sources.files import Folder

INPUT_SCHEMAS = {
    "event_log": schema.EVENT_SCHEMA,
    "event_archive": schema.EVENT_SCHEMA,
    "courses": schema.COURSE_SCHEMA,
    "event_batches": schema.EVENT_BATCH_SCHEMA,
    "course_batches": schema.COURSE_BATCH_SCHEMA,
    "event_messages": schema.EVENT_MESSAGE_SCHEMA,
    "dashboard_ranges": schema.DASHBOARD_RANGE_SCHEMA,
}

# Input bytes per cluster core in each micro-batch. Limits batch size when processing a backlog.
STREAM_BYTES_PER_CORE = 512 * 1024**2


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, without schema inference."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event log from an input folder."""
    return read_input(spark, data_dir, "event_log")


def read_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the course catalogue from an input folder."""
    return read_input(spark, data_dir, "courses")


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream that also picks up files added later."""
    table = Folder(spark, data_dir).child(f"{name}.parquet")
    # The file source rejects a path to a single file, but accepts a glob that matches it.
    path = table.path if table.is_folder() else f"{data_dir}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(INPUT_SCHEMAS[name])
        .option(
            "maxBytesPerTrigger",
            STREAM_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
        # The default would ignore a new file whose modification time is over a week old.
        .option("maxFileAge", "36500d")
        .parquet(path)
    )
