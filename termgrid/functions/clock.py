"""Column expressions for times, weekdays and dates. All are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from termgrid.functions import ColumnOrName, as_column
from termgrid.functions.text import extract_int_group

# Weekday codes, starting on Monday: R is Thursday and U is Sunday.
WEEKDAY_CODES = ("M", "T", "W", "R", "F", "S", "U")
WORKING_DAYS = WEEKDAY_CODES[:5]

# Time and date formats: `13:5` in requests; `1:10 pm - 2:30 pm` and `Sep 08, 2016` in listings.
INPUT_TIME_PATTERN = r"([0-9]{1,2}):([0-9]{1,2})"
TWELVE_HOUR_TIME_PATTERN = r"(1[0-2]|0?[1-9]):([0-5]?[0-9])\s+([ap])m"
TIME_RANGE_PATTERN = (
    rf"(?iU)\A{TWELVE_HOUR_TIME_PATTERN}\s*-\s*{TWELVE_HOUR_TIME_PATTERN}\z"
)
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
LISTING_DATE_PATTERN = rf"\A(?:{'|'.join(MONTHS)}) [0-9]{{2}}, [0-9]{{4}}\z"

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def start_minute() -> Column:
    """Return a meeting's start time in minutes since midnight, or null if its hour or minute is null."""
    return F.expr("60 * starthour + startmin")


def end_minute() -> Column:
    """Return a meeting's end time (exclusive) in minutes since midnight."""
    return F.expr("60 * endhour + endmin")


def parse_minute_of_day(text: ColumnOrName) -> Column:
    """Parse `H:M` into minutes since midnight. Return null for any other format."""
    anchored_pattern = rf"\A{INPUT_TIME_PATTERN}\z"
    return extract_int_group(text, anchored_pattern, 1) * 60 + extract_int_group(
        text, anchored_pattern, 2
    )


def parse_meeting_times(text: ColumnOrName) -> dict[str, Column]:
    """Parse a listing's time range into start and end hour (24-hour) and minute columns.

    All four columns are null if either time is malformed.
    """

    def parse_hour(group: int) -> Column:
        is_pm = F.regexp_extract(text, TIME_RANGE_PATTERN, group + 2).isin("p", "P")
        return extract_int_group(text, TIME_RANGE_PATTERN, group) % 12 + F.when(
            is_pm, 12
        ).otherwise(0)

    return {
        "starthour": parse_hour(1),
        "startmin": extract_int_group(text, TIME_RANGE_PATTERN, 2),
        "endhour": parse_hour(4),
        "endmin": extract_int_group(text, TIME_RANGE_PATTERN, 5),
    }


def format_time(hour: ColumnOrName, minute: ColumnOrName) -> Column:
    """Format a time as zero-padded `HH:MM`. Return null if either input is null."""

    def zero_pad(number: ColumnOrName) -> Column:
        digits = as_column(number).cast("string")
        return F.lpad(digits, F.greatest(F.length(digits), F.lit(2)), "0")

    return F.concat(zero_pad(hour), F.lit(":"), zero_pad(minute))


def meeting_id() -> Column:
    """Build an ID from a row's weekday and unpadded times, such as `M8:10:9:0`. Return null if any part is null."""
    return F.expr(
        "weekday || starthour || ':' || startmin || ':' || endhour || ':' || endmin"
    )


def weekday_ordinal(weekday: ColumnOrName = "weekday", other: int = 6) -> Column:
    """Return 1 to 5 for Monday to Friday, and `other` for any other value."""
    position = F.array_position(F.lit(list(WORKING_DAYS)), as_column(weekday)).cast(
        "int"
    )
    return F.when(position > 0, position).otherwise(other)


def parse_listing_date(text: ColumnOrName) -> Column:
    """Parse a date such as `Sep 08, 2016`. Return null for invalid dates and other formats.

    Rearranging the string and casting it is several times faster than parsing it with a date format.
    """
    month = F.find_in_set(F.substring(text, 1, 3), F.lit(",".join(MONTHS)))
    iso_date = F.concat_ws("-", F.substring(text, 9, 4), month, F.substring(text, 5, 2))
    return F.when(as_column(text).rlike(LISTING_DATE_PATTERN), iso_date).try_cast(
        "date"
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )
