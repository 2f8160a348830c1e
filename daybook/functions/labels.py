"""Human-readable labels for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, concat, date_format, get, least, lit

# Byte size units, in increasing powers of 1,024.
BYTE_UNITS = ("B", "KB", "MB", "GB", "TB")


def partition_name(day: Column) -> Column:
    """Return the name of a daily event partition, such as ``events_20250119``."""
    return concat(lit("events_"), date_format(day, "yyyyMMdd"))


def format_byte_size(num_bytes: Column) -> Column:
    """Format a byte count in the largest applicable unit, such as ``1,023 B`` or ``1.5 MB``."""
    exponent = sum(
        (num_bytes >= 1024**i).cast("int") for i in range(1, len(BYTE_UNITS))
    )
    decimals = least(exponent, lit(1))
    number = call_function(
        "format_number", num_bytes / F.pow(lit(1024), exponent), decimals
    )
    return concat(number, lit(" "), get(lit(list(BYTE_UNITS)), exponent))
