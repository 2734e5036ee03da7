"""Write rows in the delimited delivery format as a directory of part files."""

from pyspark.sql import DataFrame

from sluiceway.functions.delimited import RECORD_TERMINATOR, encode_record


def write_delimited(df: DataFrame, path: str) -> None:
    """Write all columns of ``df``, in order, to a new directory, in parallel and without a shuffle.

    The part files have no header, so concatenating them in any order produces a valid file.
    """
    df.select(encode_record(df.schema).alias("record")).write.text(
        path, lineSep=RECORD_TERMINATOR
    )
