"""SparkSession creation and helpers for working with a caller-owned session."""

import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Config applied by ``build_session``. The Spark UI is disabled; monitor jobs in Spark's event log.
SESSION_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.ui.enabled": "false",
}

# Per session and config key: the original value, followed by each active ``setting`` override.
_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_overrides_lock = threading.Lock()


def build_session(app_name: str = "daybook") -> SparkSession:
    """Get or create a session for the CLI. Master and resources are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def create_small_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a small or empty DataFrame that needs no workers and has known size statistics."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@contextmanager
def setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Override a session config value for the duration of a ``with`` block.

    Blocks in different threads may overlap. The original value is restored when the last one exits.
    """
    token = object()
    with _overrides_lock:
        values = _overrides.setdefault((spark, key), {None: spark.conf.get(key, None)})
        values[token] = str(value)
        spark.conf.set(key, values[token])
    try:
        yield
    finally:
        with _overrides_lock:
            del values[token]
            *earlier_values, restored_value = values.values()
            if not earlier_values:
                del _overrides[spark, key]
            if restored_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, restored_value)


@contextmanager
def shuffled_joins(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins within a ``with`` block. Broadcast hints still apply.

    Spark decides based on compressed size. Repeated ids, especially arrays of them, compress so
    well that broadcasting a seemingly small table can exhaust driver memory.
    """
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, "spark.sql.adaptive.autoBroadcastJoinThreshold", -1),
    ):
        yield


@contextmanager
def cached(df: DataFrame, *, keep_partitioning: bool = False) -> Iterator[DataFrame]:
    """Eagerly cache ``df`` within a ``with`` block, so its size is known when planning joins.

    Small partitions are coalesced unless ``keep_partitioning`` is set so later steps can reuse the
    partitioning. Lineage is preserved, so partitions are recomputed if an executor is lost.
    """
    partitioning_conf_key = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    try:
        with setting(df.sparkSession, partitioning_conf_key, not keep_partitioning):
            df.persist().count()
        yield df
    finally:
        df.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently to improve cluster utilisation.

    Results are returned in input order. The first failure is raised after all actions finish.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
