"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    pmod,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from daybook.session import get_shuffle_parallelism
from daybook.sources.workspace import generate_unique_name, generate_unique_path

_SAMPLE_HASH_BUCKETS = 2**40


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def digest(content: Column) -> Column:
    """Return the first 16 bytes of the SHA-256 hash of ``content``, for use as a join key."""
    return substring(unhex(sha2(content, 256)), 1, 16)


def row_key() -> Column:
    """Return a non-null document join key, shared only by rows with the same id and text."""
    return digest(
        concat_ws(":", coalesce(col("doc_id").cast("string"), lit("")), "text")
    )


def bounded_sample(rows: DataFrame, size: int) -> DataFrame:
    """Return a deterministic, hash-based sample of at most ``size`` distinct rows."""
    bucket = pmod(xxhash64(*rows.columns), lit(_SAMPLE_HASH_BUCKETS))
    # Pre-filter so that each partition does not contribute ``size`` candidate rows to the limit.
    fraction = min(1, 4 * size / max(rows.count(), 1))
    return (
        rows.filter(bucket < fraction * _SAMPLE_HASH_BUCKETS)
        .distinct()
        .orderBy(bucket, *rows.columns)
        .limit(size)
    )


def materialize_bucketed(
    rows: DataFrame, key: str, label: str, **options: str
) -> DataFrame:
    """Materialize ``rows`` in shared storage, bucketed so that joins on ``key`` avoid a shuffle."""
    spark = rows.sparkSession
    name = generate_unique_name(label)
    writer = rows.write.options(path=generate_unique_path(spark, label), **options)
    writer.bucketBy(get_shuffle_parallelism(spark), key).saveAsTable(name, "parquet")
    bucketed_df = spark.table(name)
    # This drops only the catalog entry. The DataFrame retains the files and bucketing metadata.
    spark.sql(f"DROP TABLE {name}")
    return bucketed_df
