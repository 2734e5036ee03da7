"""Subscription end dates and active status, derived from the start date and term."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluiceway.clock import RunTime
from sluiceway.functions.dates import is_in_run_month, month_index

# Month indexes of January of year 1 and December 9999, the bounds of the storable date range.
_MIN_MONTH_INDEX = 12
_MAX_MONTH_INDEX = 9999 * 12 + 11


def parse_term_months(term: Column | str) -> Column:
    """Parse the leading integer of a free-text term: 12 for ``12 months`` and 3 for ``3.9``.

    Return 0 if the term is null or has no leading integer, and null if it overflows 64 bits.
    """
    # Inserting a zero after the sign makes every term numeric in a single regex pass.
    number = F.regexp_replace(
        F.coalesce(term, F.lit("")), r"(?s)^\s*([+-]?)(\d*).*", r"$1\0$2"
    )
    return number.try_cast("bigint")


def end_date(start: Column | str, months: Column) -> Column:
    """Return a term's exclusive end date, clamped to month end, or null outside years 1 to 9999."""
    start_month = month_index(start)
    is_in_range = months.between(
        _MIN_MONTH_INDEX - start_month, _MAX_MONTH_INDEX - start_month
    )
    return F.add_months(start, F.when(is_in_range, months).cast("int"))


def is_active(start_col: str, end: Column, run: RunTime) -> Column:
    """Check if a subscription starts in the run month or ends after the run date. Never null.

    The start date need not have passed: a subscription starting in a later month is already active.
    """
    return F.coalesce(is_in_run_month(start_col, run) | (end > run.day), F.lit(False))


def status_label(active: Column) -> Column:
    return F.when(active, "ACTIVE").otherwise("INACTIVE")
