"""The declared shape of every input, and the vocabulary of the event log."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Business days, hours and weeks are those of this zone, whatever the session's zone is.
BUSINESS_ZONE = "Asia/Seoul"

# The event types that the live table accepts, in funnel order.
EVENT_TYPES = ("page_view", "signup", "enroll", "purchase", "refund", "error")

# A session id can be shared by several users, so a session is the pair.
SESSION_KEY = ["session_id", "user_id"]

# One user's dealings with one course.
LEARNER_KEY = ["user_id", "course_id"]


def _build_schema(**types: DataType) -> StructType:
    return StructType([StructField(name, kind) for name, kind in types.items()])


def extend_schema(schema: StructType, **types: DataType) -> StructType:
    """``schema`` followed by further columns."""
    return StructType(schema.fields + _build_schema(**types).fields)


def _to_raw_batch_schema(schema: StructType) -> StructType:
    """Rows before validation: numbered, grouped into batches, and with integers of any size."""
    types = {
        f.name: LongType() if f.dataType == IntegerType() else f.dataType
        for f in schema
    }
    return _build_schema(row_id=LongType(), batch_id=LongType(), **types)


EVENT_SCHEMA = _build_schema(
    event_id=StringType(),
    event_type=StringType(),
    event_time=TimestampType(),
    user_id=StringType(),
    session_id=StringType(),
    course_id=StringType(),
    amount=IntegerType(),
    error_code=StringType(),
)
EVENT_COLUMNS = EVENT_SCHEMA.fieldNames()
DATED_EVENT_SCHEMA = extend_schema(EVENT_SCHEMA, event_date=DateType())

COURSE_SCHEMA = _build_schema(
    course_id=StringType(),
    title=StringType(),
    category=StringType(),
    price=IntegerType(),
    discount_price=IntegerType(),
    is_free=BooleanType(),
)
COURSE_COLUMNS = COURSE_SCHEMA.fieldNames()

EVENT_BATCH_SCHEMA = _to_raw_batch_schema(EVENT_SCHEMA)
COURSE_BATCH_SCHEMA = _to_raw_batch_schema(COURSE_SCHEMA)
EVENT_MESSAGE_SCHEMA = _build_schema(
    message_id=LongType(), received_at=TimestampType(), payload=StringType()
)
DASHBOARD_RANGE_SCHEMA = _build_schema(
    range_id=LongType(), range_start=TimestampType(), range_end=TimestampType()
)
