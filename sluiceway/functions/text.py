"""String expressions. The source databases ignore case and trailing spaces in comparisons."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_text(col_name: str) -> Column:
    """Check that a column is not null, empty or only spaces. Never null, so safe to negate."""
    return F.col(col_name).isNotNull() & (F.rtrim(col_name) != "")


def text_or_null(col_name: str) -> Column:
    """Replace blank values with null, leaving other values unchanged."""
    return F.when(has_text(col_name), F.col(col_name))


def normalize_for_comparison(text: Column | str) -> Column:
    """Normalize a string so that comparisons ignore case and trailing spaces."""
    return F.lower(F.rtrim(text))


def normalize_email(email: Column | str) -> Column:
    """Trim and lowercase an email address. Return null if it has no ``@``."""
    return F.when(F.contains(email, F.lit("@")), F.lower(F.trim(email)))
