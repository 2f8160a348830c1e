"""Validation rules for the live tables, applied by the loaders because Parquet enforces none."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    concat_ws,
    count_if,
    inline,
    lit,
    lower,
    nullif,
    struct,
    when,
)

from daybook.functions.measures import sum_or_zero
from daybook.schema import EVENT_TYPES

# A hyphenated UUID. The anchors are \A and \z because $ would accept a trailing newline.
UUID_PATTERN = r"\A[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}\z"

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1


@dataclass(frozen=True)
class Rule:
    """A constraint on one column. ``broken`` is true for violating rows and is never null."""

    name: str
    column: str
    broken: Column


class InvalidRows(ValueError):
    """Raised when rows fail validation. ``violations`` maps each violated rule to its row count."""

    def __init__(self, violations: dict[str, int]):
        super().__init__(
            ", ".join(f"{rule}: {count} rows" for rule, count in violations.items())
        )
        self.violations = violations


def _not_null_rule(column: str) -> Rule:
    return Rule(f"{column}_null", column, col(column).isNull())


def _value_rule(column: str, suffix: str, condition: Column) -> Rule:
    """Build a rule that requires non-null values to satisfy ``condition``. Nulls pass."""
    return Rule(f"{column}_{suffix}", column, col(column).isNotNull() & ~condition)


def _int32_range_rule(column: str) -> Rule:
    return _value_rule(column, "range", col(column).between(INT32_MIN, INT32_MAX))


def event_rules() -> list[Rule]:
    """Return the validation rules for events, in column order."""
    return [
        _not_null_rule("event_id"),
        _value_rule("event_id", "form", col("event_id").rlike(UUID_PATTERN)),
        _not_null_rule("event_type"),
        _value_rule("event_type", "unknown", col("event_type").isin(*EVENT_TYPES)),
        _not_null_rule("event_time"),
        _not_null_rule("user_id"),
        _not_null_rule("session_id"),
        _int32_range_rule("amount"),
    ]


def course_rules() -> list[Rule]:
    """Return the validation rules for courses, in column order."""
    return [
        _not_null_rule("course_id"),
        _not_null_rule("title"),
        _not_null_rule("category"),
        _not_null_rule("price"),
        _int32_range_rule("price"),
        _int32_range_rule("discount_price"),
        _not_null_rule("is_free"),
    ]


def is_valid(rules: Sequence[Rule]) -> Column:
    """Return a predicate that is true for rows that pass every rule."""
    return ~reduce(or_, (rule.broken for rule in rules))


def bad_columns(rules: Sequence[Rule]) -> Column:
    """Return the comma-separated names of a row's invalid columns, or null for a valid row."""
    names = concat_ws(",", *[when(rule.broken, rule.column) for rule in rules])
    return nullif(names, lit(""))


def normalize_events(events: DataFrame) -> DataFrame:
    """Conform valid events to the live table: lowercase ``event_id`` and cast ``amount`` to int."""
    return events.withColumns(
        {"event_id": lower("event_id"), "amount": col("amount").try_cast("int")}
    )


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Return the events that pass row-level validation, normalized for the live table."""
    return normalize_events(events.filter(is_valid(event_rules())))


def violations(batches: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count the violating rows and affected batches per rule, including zero counts."""
    counts = [count_if(rule.broken).alias(rule.name) for rule in rules]
    per_batch = batches.groupBy("batch_id").agg(*counts)
    totals = [
        struct(
            lit(rule.name).alias("rule"),
            sum_or_zero(rule.name).alias("violations"),
            count_if(col(rule.name) > 0).alias("batches"),
        )
        for rule in rules
    ]
    return per_batch.agg(array(*totals).alias("rules")).select(inline("rules"))


def validate_batches(event_batches: DataFrame, course_batches: DataFrame) -> DataFrame:
    """Return the :func:`violations` of event and course batches, labeled by ``table_name``."""
    event_violations = violations(event_batches, event_rules())
    course_violations = violations(course_batches, course_rules())
    return event_violations.select(
        lit("event_batches").alias("table_name"), "*"
    ).unionByName(
        course_violations.select(lit("course_batches").alias("table_name"), "*")
    )


def summarize_batch_validation(
    event_batches: DataFrame, course_batches: DataFrame
) -> DataFrame:
    """Return each batch's event, course and invalid row counts, and whether it is ``accepted``."""

    def flag_valid_rows(
        df: DataFrame, rules: Sequence[Rule], is_event: bool
    ) -> DataFrame:
        return df.select(
            "batch_id",
            lit(is_event).alias("is_event"),
            is_valid(rules).alias("is_valid"),
        )

    return (
        flag_valid_rows(event_batches, event_rules(), is_event=True)
        .unionByName(flag_valid_rows(course_batches, course_rules(), is_event=False))
        .groupBy("batch_id")
        .agg(
            count_if("is_event").alias("event_rows"),
            count_if(~col("is_event")).alias("course_rows"),
            count_if(~col("is_valid")).alias("bad_rows"),
            bool_and("is_valid").alias("accepted"),
        )
    )


def require_valid(df: DataFrame, rules: Sequence[Rule]) -> None:
    """Raise :class:`InvalidRows` if any row violates a rule."""
    counts = df.agg(*[count_if(rule.broken).alias(rule.name) for rule in rules]).first()
    violation_counts = {rule: count for rule, count in counts.asDict().items() if count}
    if violation_counts:
        raise InvalidRows(violation_counts)
