"""Helpers for building small test inputs and comparing results."""

from collections import Counter
from collections.abc import Callable, Iterator
from datetime import datetime, timedelta, timezone
from itertools import takewhile
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from daybook.session import create_small_df
from daybook.sources.inputs import INPUT_SCHEMAS

SEOUL_TZ = timezone(timedelta(hours=9))


def at(local_time: str) -> datetime:
    """Parse an ISO timestamp in Seoul local time into a timezone-aware datetime."""
    return datetime.fromisoformat(local_time).replace(tzinfo=SEOUL_TZ)


def uuid(number: int) -> str:
    return f"00000000-0000-0000-0000-{number:012x}"


def make_event(
    number,
    event_type,
    time,
    user="u1",
    session="s1",
    course=None,
    amount=None,
    code=None,
):
    """Build an event log row. ``time`` is a datetime or an ISO string in Seoul local time."""
    time = at(time) if isinstance(time, str) else time
    return (uuid(number), event_type, time, user, session, course, amount, code)


def course(course_id, category="craft", price=50_000, discount=None, is_free=False):
    """Build a course catalogue row."""
    return (course_id, f"Title of {course_id}", category, price, discount, is_free)


def frame(spark, table_name: str, rows) -> DataFrame:
    """Create a DataFrame from rows using the input table's declared schema."""
    return create_small_df(spark, INPUT_SCHEMAS[table_name], rows)


def write_rows(path: Path, table_name: str, rows) -> None:
    schema = to_arrow_schema(INPUT_SCHEMAS[table_name])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_inputs(folder: Path, **tables) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for table_name in INPUT_SCHEMAS:
        write_rows(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table_name in INPUT_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return conn.sql(query).to_arrow_table()


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as tuples, preserving row order and timestamp time zones."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def to_multiset(result: DataFrame | pa.Table | list) -> Counter:
    """Return a multiset of rows for order-insensitive comparison, rounding floats to 9 decimals."""
    tuples = result if isinstance(result, list) else rows(result)
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in tuples
    )


def get_parquet_mtimes(folder) -> dict[str, int]:
    """Map each Parquet file under ``folder`` to its modification time in nanoseconds."""
    return {
        str(path): path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")
    }


def get_input_files(df: DataFrame) -> list[str]:
    """Return the local paths of a DataFrame's input files."""
    return [uri.removeprefix("file://") for uri in df.inputFiles()]


def is_sorted_file(path: str, *columns: str) -> bool:
    keys = rows(pq.ParquetFile(path).read(columns=list(columns)))
    return keys == sorted(keys)


def get_physical_plan(df: DataFrame) -> str:
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def _capture_stages(spark, action: Callable[[], object]) -> Iterator:
    context = spark.sparkContext._jsc.sc()
    gateway = spark.sparkContext._gateway
    no_quantiles = gateway.new_array(gateway.jvm.double, 0)

    def iter_stages_newest_first() -> Iterator:
        context.listenerBus().waitUntilEmpty()
        stages = context.statusStore().stageList(None, False, False, no_quantiles, None)
        return (stages.apply(n) for n in range(stages.size()))

    last_stage_id = next((stage.stageId() for stage in iter_stages_newest_first()), -1)
    action()
    return takewhile(
        lambda stage: stage.stageId() > last_stage_id, iter_stages_newest_first()
    )


def count_rows_read(spark, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of rows Spark tasks read from files."""
    return sum(stage.inputRecords() for stage in _capture_stages(spark, action))


def count_rows_shuffled(spark, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of shuffle records written by Spark tasks."""
    return sum(stage.shuffleWriteRecords() for stage in _capture_stages(spark, action))
