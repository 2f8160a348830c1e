"""Parse the stream buffer's JSON messages into events."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    octet_length,
    try_parse_json,
    when,
)

from daybook.functions.outsized import MIN_PARSER_LIMIT, prune_json_object
from daybook.functions.payloads import (
    has_json_field,
    parse_with_sentinel,
    parse_rfc3339_timestamp,
    extract_validated_object,
    get_typed_field,
)
from daybook.operators.validation import event_rules, is_valid
from daybook.schema import EVENT_COLUMNS
from daybook.session import setting

# Fields that may be missing or null. A value of the wrong JSON type still invalidates the message.
OPTIONAL_MEMBERS = ("course_id", "amount", "error_code")


def allow_duplicate_json_keys(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager in which Spark accepts duplicate JSON keys, as most parsers do."""
    return setting(spark, "spark.sql.variant.allowDuplicateKeys", True)


def _with_parsed_payload(messages: DataFrame) -> DataFrame:
    """Add the parsed payload as a ``document`` column.

    The single-element ``explode`` is an optimization barrier. Without it, the optimizer would
    inline the parser into every downstream filter, once per referenced field. A payload is only
    reparsed if it failed to parse and is long enough to have hit one of the parser's limits.
    """
    payload = col("payload")
    document = col("document")
    needs_reparse = document.isNull() & (octet_length(payload) > MIN_PARSER_LIMIT)
    reparsed = try_parse_json(
        prune_json_object(when(needs_reparse, payload), EVENT_COLUMNS)
    )
    return (
        messages.withColumn("document", explode(array(parse_with_sentinel(payload))))
        .withColumn("document", extract_validated_object(document, payload))
        .withColumn("document", explode(array(coalesce(document, reparsed))))
    )


def with_event_time(messages: DataFrame) -> DataFrame:
    """Add ``event_time``, which is null unless the payload is a JSON object with a valid one."""
    event_time = parse_rfc3339_timestamp(col("time_text")).alias("event_time")
    return (
        _with_parsed_payload(messages)
        .withColumn(
            "time_text", get_typed_field(col("document"), "event_time", "STRING")
        )
        .select(*messages.columns, event_time)
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add the event columns and an ``is_valid`` flag for events the live table can accept.

    A valid payload is exactly one JSON object whose fields have the expected JSON types and satisfy
    all constraints. Fields outside the event schema are ignored.
    """
    document = col("document")
    fields = {
        name: get_typed_field(
            document, name, "BIGINT" if name == "amount" else "STRING"
        )
        for name in EVENT_COLUMNS
    }
    valid = is_valid(event_rules())
    for name in OPTIONAL_MEMBERS:
        valid &= col(name).isNotNull() | ~has_json_field(document, name)
    return (
        _with_parsed_payload(messages)
        .withColumns(fields)
        .withColumn("event_time", parse_rfc3339_timestamp(col("event_time")))
        .select(*messages.columns, *EVENT_COLUMNS, valid.alias("is_valid"))
    )
