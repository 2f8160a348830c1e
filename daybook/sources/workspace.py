"""Intermediate tables stored in the shared checkpoint directory to survive executor loss."""

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from daybook.session import is_local, setting
from daybook.sources.parquet import write_parquet

# Paths of the intermediate tables written by this process. Only these can be dropped.
_owned_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder. A cluster must name its own,
    because the machines do not see each other's disks.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="daybook-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def generate_unique_name(prefix: str) -> str:
    """Generate a unique table or folder name with the given prefix."""
    return f"{prefix}_{uuid.uuid4().hex}"


def generate_unique_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/daybook/{generate_unique_name(prefix)}"


def materialize(rows: DataFrame, prefix: str, **options: str) -> DataFrame:
    """Write ``rows`` to an intermediate table with the given Parquet options and read it back.

    This computes the rows once, truncates their lineage, and gives the optimizer an accurate size
    for broadcast decisions. Upstream shuffle files are cleaned up.
    """
    spark = rows.sparkSession
    path = generate_unique_path(spark, prefix)
    with setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", True
    ):
        write_parquet(rows, path, **options)
    table = spark.read.schema(rows.schema).parquet(path)
    _owned_folders[table] = path
    return table


def drop_materialized(*tables: DataFrame) -> None:
    """Delete materialized tables that are no longer needed. Other DataFrames are ignored."""
    for table in tables:
        if folder := _owned_folders.pop(table, None):
            spark = table.sparkSession
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize_with_metrics(
    rows: DataFrame, prefix: str, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Run :func:`materialize` and also return aggregate metrics observed during the write."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    table = materialize(rows.observe(observation, *metric_columns), prefix)
    return table, observation.get
