"""Date expressions that are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluiceway.clock import RunTime

# Sentinel that the source databases store for an unknown date.
ZERO_DATE = "0000-00-00"


def day_literal(day: date) -> Column:
    """Build a literal for a date from the data. ``F.lit`` fails on sentinels such as 0001-01-01."""
    return F.lit(day.isoformat()).cast("date")


def is_before_day(col_name: str, day: date) -> Column:
    """Check if a timestamp is before ``day``. The column is uncast to allow predicate pushdown."""
    return F.col(col_name) < day_literal(day).cast("timestamp_ntz")


def is_between_days(col_name: str, first_day: date, last_day: date) -> Column:
    """Check if a timestamp falls between ``first_day`` and ``last_day``, inclusive."""
    end_exclusive = F.date_add(day_literal(last_day), 1).cast("timestamp_ntz")
    return ~is_before_day(col_name, first_day) & (F.col(col_name) < end_exclusive)


def is_on_day(col_name: str, day: date) -> Column:
    return is_between_days(col_name, day, day)


def is_in_run_month(col_name: str, run: RunTime) -> Column:
    """Check if a date falls in the run month, including days after the run date."""
    return F.col(col_name).between(run.month_start, run.month_end)


def month_index(day: Column | str) -> Column:
    """Return the months since January of year 0, for integer month arithmetic and comparison."""
    return F.year(day) * 12 + F.month(day) - 1


def month_end(index: Column) -> Column:
    """Return the last day of the month with the given :func:`month_index`."""
    return F.last_day(F.add_months(F.lit(date(2000, 1, 1)), index - 2000 * 12))


def format_date(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd``."""
    return timestamp.cast("date").cast("string")


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds.

    ``date_format`` would convert through the session time zone and shift timestamps that fall in
    its daylight-saving gap.
    """
    return F.substring_index(timestamp.cast("string"), ".", 1)


def year_month_or_null(date_str: Column) -> Column:
    """Convert a date string to ``yyyyMM``, even if its month or day is zero.

    Return null for the zero date and for strings in any other format.
    """
    is_date = (date_str != ZERO_DATE) & date_str.rlike(r"^\d{4}-\d{2}-\d{2}\z")
    return F.when(
        is_date, F.concat(F.substring(date_str, 1, 4), F.substring(date_str, 6, 2))
    )
