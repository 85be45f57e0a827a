"""String formatting for wall-clock timestamps.

``date_format`` converts its input through the session time zone, which shifts times that fall in
a gap, such as a DST transition. These functions read the calendar fields as they are stored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_date(timestamp: Column) -> Column:
    """Format a timestamp as month/day/year, e.g. ``03/07/2024``."""
    month = _zero_pad(F.month(timestamp), 2)
    day = _zero_pad(F.dayofmonth(timestamp), 2)
    return F.concat(month, F.lit("/"), day, F.lit("/"), _zero_pad(F.year(timestamp), 4))


def format_month(timestamp: Column) -> Column:
    """Format a timestamp as year-month, e.g. ``2024-03``."""
    return F.concat(
        _zero_pad(F.year(timestamp), 4), F.lit("-"), _zero_pad(F.month(timestamp), 2)
    )


def month_start(timestamp: Column) -> Column:
    return F.trunc(timestamp.cast("date"), "month")


def _zero_pad(number: Column, min_width: int) -> Column:
    text = number.cast("string")
    return F.when(number < 10**min_width, F.lpad(text, min_width, "0")).otherwise(text)
