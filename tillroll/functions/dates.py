"""Date parsing and calendar arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    datediff,
    floor,
    last_day,
    lit,
    make_date,
    month,
    quarter,
    regexp_like,
    replace,
    substring,
    substring_index,
    trunc,
    when,
)

# Match the whole string as month/day/year in ASCII digits. Year 0000 is invalid.
_MONTH_DAY_YEAR_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"


def parse_date(text: Column | str) -> Column:
    """Parse ``3/7/2022`` or ``03/07/2022``; return null for invalid or whitespace-padded input.

    The parts are reordered and cast because, unlike pattern-based parsing, a cast does not depend
    on the session time zone or time parser policy.
    """
    year = substring_index(text, "/", -1)
    month_day = replace(substring_index(text, "/", 2), lit("/"), lit("-"))
    date = concat_ws("-", year, month_day).try_cast("date")
    return when(regexp_like(text, lit(_MONTH_DAY_YEAR_PATTERN)), date)


def month_start(date: Column | str) -> Column:
    """Truncate the date to the first day of its month."""
    return trunc(date, "month")


def month_label(date: Column) -> Column:
    """Format the date as ``YYYY-MM``."""
    return substring(date.cast("string"), 1, 7)


def month_number(date: Column | str) -> Column:
    """Return the date's month ordinal, where consecutive months differ by one."""
    return F.year(date) * 12 + month(date) - 1


def month_from_number(ordinal: Column) -> Column:
    """Return the first day of the month for a ``month_number`` ordinal."""
    return make_date(floor(ordinal / 12).cast("int"), ordinal % 12 + 1, lit(1))


def month_index(end_date: Column | str, start_date: Column | str) -> Column:
    """Return the calendar months from ``start_date`` to ``end_date``, ignoring the day of month."""
    return month_number(end_date) - month_number(start_date)


def quarter_number(date: Column | str) -> Column:
    """Return the date's quarter ordinal, where consecutive quarters differ by one."""
    return F.year(date) * 4 + quarter(date) - 1


def quarter_end(ordinal: Column) -> Column:
    """Return the last day of the quarter for a ``quarter_number`` ordinal."""
    return last_day(month_from_number(ordinal * 3 + 2))


def ship_days(ship_date: Column | str, order_date: Column | str) -> Column:
    """Return the days from order to shipment, negative if the ship date precedes the order date."""
    return datediff(ship_date, order_date)
