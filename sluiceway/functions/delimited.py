"""Encoding and parsing of the delivery format: headerless UTF-8 records with minimal quoting.

Spark's CSV writer cannot produce it byte for byte. It trims spaces, writes empty strings as ``""``
and rewrites line breaks inside fields. Records are therefore built from column expressions.
"""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from sluiceway.functions.dates import format_timestamp

# Special characters of the format.
SEPARATOR = "\x1f"
QUOTE = '"'
RECORD_TERMINATOR = "\r\n"

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^"\x1f\r\n]*+)'
_NEXT_FIELD_PATTERN = rf"\x1f({_FIELD_PATTERN})"
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:\x1f{_FIELD_PATTERN})*+\z"


def needs_quotes(text: Column) -> Column:
    """Check if ``text`` contains the separator, a double quote, CR or LF."""
    return reduce(
        operator.or_, map(text.contains, SEPARATOR + QUOTE + RECORD_TERMINATOR)
    )


def encode_record(schema: StructType) -> Column:
    """Serialize the columns of any flat schema as one record, without the trailing CRLF.

    Nulls and empty strings both produce an empty field.
    """
    fields = [
        F.coalesce(serialize_value(_field_column(field), field.dataType), F.lit(""))
        for field in schema
    ]
    record = F.concat_ws(SEPARATOR, *fields)

    # Few rows need quoting, so check the whole row before checking individual fields.
    string_cols = [
        _field_column(field)
        for field in schema
        if isinstance(field.dataType, StringType)
    ]
    if string_cols:
        quoted = F.array_join(
            F.transform(F.array(*fields), _quote_if_needed), SEPARATOR
        )
        record = F.when(needs_quotes(F.concat_ws("", *string_cols)), quoted).otherwise(
            record
        )

    # Quote a single empty field so that readers do not mistake the record for a blank line.
    return (
        F.when(record == "", QUOTE * 2).otherwise(record)
        if len(fields) == 1
        else record
    )


def record_size_bytes(record: Column | str) -> Column:
    """Return the size of a written record in bytes, including the trailing CRLF."""
    return F.octet_length(record).cast("bigint") + len(RECORD_TERMINATOR)


def _quote_if_needed(text: Column) -> Column:
    quote = F.lit(QUOTE)
    quoted = F.concat(quote, F.replace(text, quote, F.lit(QUOTE * 2)), quote)
    return F.when(needs_quotes(text), quoted).otherwise(text)


def _field_column(field: StructField) -> Column:
    """Return the field's column, escaping any special characters in its name."""
    return F.col("`" + field.name.replace("`", "``") + "`")


def serialize_value(value: Column, data_type: DataType) -> Column:
    """Serialize a value to its canonical string form in the delivery format."""
    match data_type:
        case StringType():
            return value
        case TimestampNTZType():
            return format_timestamp(value)
        case TimestampType():
            seconds = F.unix_micros(value).cast("decimal(20,0)") / 1_000_000
            epoch = F.lit("1970-01-01").cast("timestamp_ntz")
            return format_timestamp(epoch + F.make_dt_interval(secs=seconds))
        case BooleanType():
            return value.cast("int").cast("string")
        case DecimalType(scale=scale) if scale > 6:
            # At this scale, a plain cast may write small values in scientific notation.
            number_format = (
                "9" * max(data_type.precision - scale - 1, 0) + "0." + "0" * scale
            )
            return F.concat(
                F.when(value < 0, "-").otherwise(""),
                F.ltrim(F.to_char(value, F.lit(number_format))),
            )
        case NumericType() | DateType() | NullType():
            return value.cast("string")
    raise TypeError(f"{value} of type {data_type.simpleString()} cannot be delivered")


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse a field leniently. It is valid only if it round-trips via :func:`serialize_value`."""
    return (
        F.concat(text, F.lit("Z")) if data_type == TimestampType() else text
    ).try_cast(data_type)


def split_record(record: Column) -> Column:
    """Split a record into unquoted fields. Return null for misplaced quotes or line breaks."""
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(SEPARATOR), record), F.lit(_NEXT_FIELD_PATTERN)
    )
    unquoted = F.when(
        record.rlike(_RECORD_PATTERN), F.transform(quoted_fields, _unquote)
    )
    return F.when(needs_quotes(record), unquoted).otherwise(F.split(record, SEPARATOR))


def _unquote(field: Column) -> Column:
    content = F.substr(field, F.lit(2), F.length(field) - 2)
    unescaped = F.replace(content, F.lit(QUOTE * 2), F.lit(QUOTE))
    return F.when(field.startswith(QUOTE), unescaped).otherwise(field)
