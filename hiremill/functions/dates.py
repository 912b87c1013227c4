"""Date helpers. Days and weeks are computed in UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def to_utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the UTC week containing ``timestamp``."""
    return F.trunc(to_utc_date(timestamp), "week")


def get_previous_date(dates: Column | str, date: Column | str) -> Column:
    """Return the element before ``date`` in the sorted array ``dates``, or null if it is the first."""
    return F.get(dates, get_date_index(dates, date) - 1)


def get_next_date(dates: Column | str, date: Column | str) -> Column:
    """Return the element after ``date`` in the sorted array ``dates``, or null if it is the last."""
    return F.get(dates, get_date_index(dates, date) + 1)


def get_date_index(dates: Column | str, date: Column | str) -> Column:
    """Return the zero-based index of ``date`` in the array ``dates``, which must contain it."""
    return (
        F.array_position(dates, F.col(date) if isinstance(date, str) else date).cast(
            "int"
        )
        - 1
    )
