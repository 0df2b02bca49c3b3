"""UTC date and time functions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackflow.functions import ColumnOrName, as_column

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
SECONDS_PER_DAY = 86_400
MAX_DAYS_OF_YEAR = 366
MAX_WEEKS_OF_YEAR = 53

_DATE_AND_TIME = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?"
_ZONE = r"(Z|[+-]\d\d:\d\d)"
# 1970-01-01 was a Thursday, three days after a Monday.
_EPOCH_WEEKDAY = 3


def parse_instant(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with optional ``T``, fraction and offset; null if invalid."""
    text = as_column(text)
    is_naive = text.rlike(rf"{_DATE_AND_TIME}\z")
    is_aware = text.rlike(rf"{_DATE_AND_TIME}{_ZONE}\z")
    return (
        F.when(is_naive, F.concat(text, F.lit("Z")))
        .when(is_aware, text)
        .try_cast("timestamp")
    )


def _epoch_day(instant: ColumnOrName) -> Column:
    return F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY)


def date(instant: ColumnOrName) -> Column:
    return F.date_from_unix_date(_epoch_day(instant).cast("int"))


def day_of_year(instant: ColumnOrName) -> Column:
    return F.dayofyear(date(instant))


def week_of_year(instant: ColumnOrName) -> Column:
    """Return the week index, with 0 for 1 to 7 January. Unlike ISO weeks, it aligns across years."""
    return F.floor((day_of_year(instant) - 1) / 7)


def week_start(instant: ColumnOrName) -> Column:
    """Truncate a timestamp to Monday 00:00 UTC of its week."""
    day = _epoch_day(instant)
    return F.timestamp_seconds(
        (day - F.pmod(day + _EPOCH_WEEKDAY, F.lit(7))) * SECONDS_PER_DAY
    )


def month_start(instant: ColumnOrName) -> Column:
    return F.trunc(date(instant), "month")


def month_label(instant: ColumnOrName) -> Column:
    return F.date_format(date(instant), "yyyy-MM")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return micros_between(start, end) / MICROS_PER_HOUR
