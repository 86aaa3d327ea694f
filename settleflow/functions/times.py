"""Timestamp parsing and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# API times are text 'YYYY-MM-DD HH:MM:SS' with an optional fraction of up to six digits.
API_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"

# Fixed validity bounds of the dimensions.
OPEN_END = "2099-12-31 00:00:00"
PRODUCTS_ACTIVE_FROM = "2021-12-31 00:00:00"


def parse_api_time(col: Column | str) -> Column:
    """Parse API time text to ``timestamp_ntz``; anything else becomes NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(API_TIME_PATTERN), c.try_cast("timestamp_ntz"))


def ntz(text: str) -> Column:
    """A zone-less timestamp literal."""
    return F.lit(text).cast("timestamp_ntz")


def time_of_day(col: Column) -> Column:
    """Time of day as text 'HH:mm:ss.SSSSSS'."""
    return F.date_format(col, "HH:mm:ss.SSSSSS")


def calendar_columns(ts: Column) -> list[Column]:
    """Year, month, day, time of day and date of a timestamp."""
    return [
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
        F.dayofmonth(ts).alias("day"),
        time_of_day(ts).alias("time"),
        F.to_date(ts).alias("date"),
    ]
