"""Helpers for running this package's kernels on executors over size-bounded batches of text."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from daybook.llm.arrays import bounded_slices, run_offsets
from daybook.sources.files import Folder
from daybook.sources.workspace import generate_unique_name, generate_unique_path

# Kernels process whole texts in slices of this many bytes so their arrays fit in the CPU cache.
SLICE_BYTES = 512 * 1024

# Spark's default allows 64 MB per Arrow batch, which both the JVM and Python hold in memory.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4_000_000

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_shipping_lock = threading.Lock()


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def prepare_session(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, and ship this library to executors."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Make this library importable on all current and future executors of the application."""
    with _shipping_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for path, source in _iter_source_files(
                resources.files("daybook"), "daybook"
            ):
                archive.writestr(path, source)
        folder = Folder(spark, generate_unique_path(spark, "code")).qualified()
        archive_name = f"{generate_unique_name('daybook')}.zip"
        folder.create_file(archive_name, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(folder.child(archive_name).path)
        _shipped_contexts.add(spark.sparkContext)


def sanitize_text(column: str = "text") -> Column:
    """Prepare text for the kernels: nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def iter_text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of at most ``limit`` bytes. An oversized text gets its own slice."""
    return bounded_slices(pc.binary_length(texts).to_numpy(), limit)


def iter_batch_slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying :func:`iter_text_slices` to ``column``."""
    for batch in batches:
        for row_slice in iter_text_slices(batch[column], limit):
            yield batch[row_slice]


def make_text_udf(
    spark: SparkSession,
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    limit: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Wrap ``kernel`` in an Arrow UDF that returns one value per text."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_text_slices(texts, limit):
                yield kernel(texts[row_slice])

    prepare_session(spark)
    # Marked nondeterministic only so the optimizer won't re-evaluate it for a filter on its result.
    return arrow_udf(apply_kernel, return_type).asNondeterministic()


def map_batches(df: DataFrame, kernel: Callable, schema: str) -> DataFrame:
    """Prepare the session and apply one of this library's kernels with ``mapInArrow``."""
    prepare_session(df.sparkSession)
    return df.mapInArrow(kernel, schema)


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.Table]:
    """Rebatch input sorted by ``key`` into tables of about ``target_rows``, never splitting a key."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        offsets = run_offsets(table[key].to_numpy())
        *complete_slices, last_slice = bounded_slices(
            offsets[1:] - offsets[:-1], target_rows
        )
        for group_slice in complete_slices:
            yield table[offsets[group_slice.start] : offsets[group_slice.stop]]
        pending = table[offsets[last_slice.start] :].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)
