"""Business metrics shared across reports: counts, revenue, rates and prices."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, count_if, lit, when

# Error rate thresholds (percent, inclusive) for the yellow and red statuses.
YELLOW_THRESHOLD_PCT = 2
RED_THRESHOLD_PCT = 5


def is_event_type(*event_types: str) -> Column:
    """Check whether the row's event type is in ``event_types``."""
    return col("event_type").isin(*event_types)


def when_event_type(event_type: str, column: Column | str) -> Column:
    """Return ``column`` for rows of the given event type, and null otherwise."""
    return when(
        is_event_type(event_type), col(column) if isinstance(column, str) else column
    )


def zero_if_null(column: Column | str) -> Column:
    """Replace nulls in ``column`` with 0."""
    return coalesce(column, lit(0))


def sum_or_zero(column: Column | str) -> Column:
    """Sum ``column``, returning 0 instead of null for empty or all-null input."""
    return zero_if_null(F.sum(column))


def count_event_type(event_type: str) -> Column:
    """Count the rows of the given event type."""
    return count_if(is_event_type(event_type))


def sum_event_amount(event_type: str) -> Column:
    """Sum ``amount`` for the given event type, preserving the stored signs."""
    return sum_or_zero(when_event_type(event_type, "amount"))


def net_amount() -> Column:
    """Return total purchases minus total refunds. Both are stored as positive amounts."""
    return sum_event_amount("purchase") - sum_event_amount("refund")


def revenue_measures() -> list[Column]:
    """Return the ``purchase_amount``, ``refund_amount`` and ``net_amount`` aggregates."""
    return [
        sum_event_amount("purchase").alias("purchase_amount"),
        sum_event_amount("refund").alias("refund_amount"),
        net_amount().alias("net_amount"),
    ]


def exact_ratio(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Divide an integer by a count, rounding to ``decimals`` places; null if the count is 0.

    Ties round away from zero. Uses integer division, as doubles can misround ties such as 14.375.
    """
    scale = 10**decimals
    doubled_numerator = F.abs(numerator).cast("decimal(20,0)") * (2 * scale)
    quotient = call_function("div", doubled_numerator + denominator, denominator * 2)
    return when(
        denominator > 0, when(numerator < 0, -quotient).otherwise(quotient) / scale
    )


def percent(numerator: Column, denominator: Column, decimals: int = 2) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``; see :func:`exact_ratio`."""
    return exact_ratio(numerator * 100, denominator, decimals)


def error_status(
    rate_pct: Column,
    yellow_threshold: float = YELLOW_THRESHOLD_PCT,
    red_threshold: float = RED_THRESHOLD_PCT,
) -> Column:
    """Classify an error rate as green, yellow or red. Return null if the rate is null."""
    return (
        when(rate_pct >= red_threshold, "red")
        .when(rate_pct >= yellow_threshold, "yellow")
        .when(rate_pct.isNotNull(), "green")
    )


def is_discounted() -> Column:
    """Check whether a course has a non-null, non-zero discount price."""
    return zero_if_null("discount_price") != 0


def effective_price() -> Column:
    """Return the course's discount price if it is discounted, otherwise its list price."""
    return when(is_discounted(), col("discount_price")).otherwise(col("price"))
