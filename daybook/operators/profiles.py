"""Data profiling: null rates, cardinality and key skew."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    least,
    lit,
    log,
    regr_r2,
    regr_slope,
    sequence,
    struct,
    when,
)

from daybook.functions.measures import zero_if_null, percent, sum_or_zero
from daybook.session import create_small_df

KEY_COLUMNS = ("user_id", "course_id")


def _summarize_columns(
    df: DataFrame, label_col: str, summarize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``summarize`` to each column's value counts (``value``, ``rows``) and union the results.

    The column name goes in ``label_col``. Each column is scanned separately, which costs no extra
    I/O on columnar files and keeps a high-cardinality column from degrading map-side aggregation
    for the others.
    """

    def summarize_column(name: str) -> DataFrame:
        counts = df.groupBy(col(name).alias("value")).agg(count("*").alias("rows"))
        return summarize(counts).select(lit(name).alias(label_col), "*")

    return reduce(DataFrame.unionByName, map(summarize_column, df.columns))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's null percentage and exact distinct count."""
    aggregates = [
        sum_or_zero(when(col("value").isNull(), col("rows"))).alias("nulls"),
        F.sum("rows").alias("rows"),
        count("value").alias("distinct_count"),
    ]
    null_pct = percent(col("nulls"), col("rows")).alias("null_pct")
    profiles = _summarize_columns(
        df, "column_name", lambda counts: counts.agg(*aggregates)
    )
    return profiles.select("column_name", null_pct, "distinct_count")


def estimate_column_profile(df: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate :func:`profile_columns` without shuffling column values.

    ``rsd`` is the relative standard deviation of the distinct counts.
    """
    profiles = [
        struct(
            lit(name).alias("column_name"),
            percent(count_if(col(name).isNull()), count("*")).alias("null_pct"),
            approx_count_distinct(name, rsd).alias("distinct_count"),
        )
        for name in df.columns
    ]
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def skew_profile(
    events: DataFrame, keys: Sequence[str] = KEY_COLUMNS, fitted_ranks: int = 1000
) -> DataFrame:
    """Measure the data skew of each key column.

    ``top10_pct`` is the share of the ten most frequent values. ``zipf_s`` is the exponent of the
    power law fitted to the top ``fitted_ranks`` counts, and ``r2`` is the goodness of fit.

    Ranks are derived from the histogram of counts, which has fewer than sqrt(2N) entries for N
    rows, so the values themselves are never sorted.
    """

    def build_histogram(counts: DataFrame) -> DataFrame:
        return counts.dropna().groupBy("rows").agg(count("*").alias("values"))

    histogram = _summarize_columns(events.select(*keys), "key_column", build_histogram)
    key_window = Window.partitionBy("key_column")
    last_rank = F.sum("values").over(key_window.orderBy(desc("rows")))
    ranks = (
        histogram.select(
            "key_column",
            "rows",
            F.sum("values").over(key_window).alias("n_keys"),
            F.sum(col("values") * col("rows")).over(key_window).alias("all_rows"),
            (last_rank - col("values") + 1).alias("first_rank"),
            least(last_rank, lit(max(fitted_ranks, 10))).alias("last_rank"),
        )
        .filter(col("first_rank") <= col("last_rank"))
        .withColumn("rank", explode(sequence("first_rank", "last_rank")))
    )
    all_keys = create_small_df(
        events.sparkSession, "key_column string", [(key,) for key in keys]
    )

    x = log("rank")
    y = when(col("rank") <= fitted_ranks, log("rows"))
    can_fit = count(y) >= 2
    is_uniform = F.min(y) == F.max(y)
    top10_count = F.sum(when(col("rank") <= 10, col("rows")))
    return (
        ranks.unionByName(all_keys, allowMissingColumns=True)
        .groupBy("key_column")
        .agg(
            zero_if_null(F.max("n_keys")).alias("n_keys"),
            percent(top10_count, F.max("all_rows")).alias("top10_pct"),
            when(can_fit, when(is_uniform, 0.0).otherwise(-regr_slope(y, x))).alias(
                "zipf_s"
            ),
            when(can_fit, when(is_uniform, 1.0).otherwise(regr_r2(y, x))).alias("r2"),
        )
    )
