"""Tests for the delimited delivery format, using Python's csv module as the reference."""

import csv
import io
import random
from datetime import UTC, date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql.types import StructType

from sluiceway.functions.delimited import encode_record
from sluiceway.plans.delivery.publishing import encode_delimited_records
from sluiceway.sinks.delimited import write_delimited
from sluiceway.sources import record_blocks
from sluiceway.sources.delivered import read_delivered
from tests.tables import values

SNIPPETS = [*'a"\x1f\r\n \t\\#,\0\ufeffé😀', "\r\n", "NULL"]
TEXT_ROW_SCHEMA = "first string, number int, last string"


def as_csv(rows) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, delimiter="\x1f").writerows(rows)
    return buffer.getvalue().encode()


def random_rows(count: int, snippets=SNIPPETS) -> list[tuple]:
    rng = random.Random(count)

    def random_text():
        return "".join(rng.choices(snippets, k=rng.randrange(5))) or None

    return [(random_text(), number, random_text()) for number in range(count)]


def read_part_files(directory) -> bytes:
    return b"".join(part.read_bytes() for part in sorted(directory.glob("part-*")))


def read(spark, path, schema_ddl=TEXT_ROW_SCHEMA, **options):
    return read_delivered(spark, str(path), StructType.fromDDL(schema_ddl), **options)


def collect_sorted_by_number(df) -> list[tuple]:
    return [tuple(row) for row in sorted(df.collect(), key=lambda row: row.number)]


def test_written_bytes_match_csv_module(spark, tmp_path):
    rows = [*random_rows(2000), ("", None, "")]
    write_delimited(spark.createDataFrame(rows, TEXT_ROW_SCHEMA), str(tmp_path / "out"))
    assert read_part_files(tmp_path / "out") == as_csv(rows)


def test_scalar_types_are_serialized_and_read_back(spark, tmp_path):
    df = spark.sql("""
        SELECT -5L AS `a.b`, 0.5::DECIMAL(10, 2) AS `c``d`, -0.00000001::DECIMAL(12, 8) AS tiny,
               true AS flag, DATE '0999-01-02' AS day, TIMESTAMP_NTZ '2024-03-10 02:30:00.9' AS gap,
               TIMESTAMP '2024-11-03 09:30:00Z' AS instant, NULL::INT AS nothing
    """)
    write_delimited(df, str(tmp_path / "out"))
    fields = ["-5", "0.50", "-0.00000001", "1", "0999-01-02", "2024-03-10 02:30:00"]
    assert read_part_files(tmp_path / "out") == as_csv(
        [[*fields, "2024-11-03 09:30:00", ""]]
    )

    (row,) = read_delivered(spark, str(tmp_path / "out"), df.schema).rows.collect()
    assert row[:5] == (
        -5,
        Decimal("0.5"),
        Decimal("-0.00000001"),
        True,
        date(999, 1, 2),
    )
    assert row.gap == datetime(2024, 3, 10, 2, 30)
    assert row.instant.astimezone(UTC) == datetime(2024, 11, 3, 9, 30, tzinfo=UTC)


def test_single_empty_field_is_not_written_as_blank_line(spark, tmp_path):
    rows = [("",), (None,), ("a",)]
    write_delimited(spark.createDataFrame(rows, "text string"), str(tmp_path / "out"))
    assert read_part_files(tmp_path / "out") == as_csv(rows)
    assert values(read(spark, tmp_path / "out", "text string").rows) == [
        (None,),
        (None,),
        ("a",),
    ]


def test_nested_columns_raise_type_error(spark):
    with pytest.raises(TypeError, match="tags"):
        encode_record(StructType.fromDDL("tags array<string>"))


def test_byte_counts_sum_to_output_size(spark, awkward_dir, tmp_path):
    records = encode_delimited_records(spark, awkward_dir, str(tmp_path / "out"))
    assert sum(size for (size,) in values(records, "byte_count")) == len(
        read_part_files(tmp_path / "out")
    )


@pytest.mark.parametrize("block_bytes", [7, 1000, 10**6])
def test_read_is_independent_of_block_boundaries(spark, tmp_path, block_bytes):
    rows = random_rows(1500)
    rows.append((as_csv([("inner", 1, "record")] * 40).decode(), len(rows), None))
    (tmp_path / "file.txt").write_bytes(as_csv(rows))
    result = read(spark, tmp_path / "file.txt", block_bytes=block_bytes)
    assert collect_sorted_by_number(result.rows) == rows
    assert result.rejected.isEmpty()


def read_records_in_blocks(
    content: bytes, block_bytes: int, **limits
) -> list[tuple[bytes, bool]]:
    """Read the content in blocks and return (raw bytes, is_fragment) for each record."""
    file = pa.BufferReader(content)
    offsets = range(0, len(content), block_bytes)
    blocks = [record_blocks.Block(file, offset, block_bytes) for offset in offsets]
    file_info = {"path": "file", "length": len(content)}
    reports = [
        file_info | block.report() | {"start": offset}
        for offset, block in zip(offsets, blocks)
    ]
    contexts = record_blocks.chain(reports)
    records = [
        r
        for b, context in zip(blocks, contexts)
        for r in b.records(context, **limits).to_pylist()
    ]
    return [
        (r["record"] + b"\r\n" * (not r["is_fragment"]), r["is_fragment"])
        for r in records
    ]


@pytest.mark.parametrize(
    "snippets", [SNIPPETS, ["\x1f", "\r\n"], ['"', "\r\n"], ["plain"]]
)
def test_records_round_trip_at_any_block_size(snippets):
    rows = random_rows(400, snippets)
    for block_bytes in range(5, 200, 13):
        assert read_records_in_blocks(as_csv(rows), block_bytes) == [
            (as_csv([r]), False) for r in rows
        ]


def test_corrupt_file_splits_consistently_without_data_loss():
    # Synthetic, deliberately corrupted text.
    tokens = random.Random(1).choices(
        [b"abc", b'"', b"\x1f", b"\r", b"\n", b"\r\n"], k=200_000
    )
    for token_count, block_sizes in ((1000, (1, 2, 3, 7)), (len(tokens), (101, 4096))):
        content = b"".join(tokens[:token_count]) + b"\r\n"
        expected = read_records_in_blocks(content, len(content), max_record_bytes=20)
        assert b"".join(record for record, _ in expected) == content
        for block_bytes in block_sizes:
            assert (
                read_records_in_blocks(content, block_bytes, max_record_bytes=20)
                == expected
            )


def test_long_quoted_field_with_embedded_records_is_not_split(spark, tmp_path):
    rows = [
        ("a", 0, "b"),
        (f"inner\x1f7\x1f{'x' * 1000}\r\n" * 11_000, 1, None),
        ("c", 2, "d"),
    ]
    (tmp_path / "file.txt").write_bytes(as_csv(rows))
    assert (
        collect_sorted_by_number(
            read(spark, tmp_path / "file.txt", block_bytes=10**6).rows
        )
        == rows
    )


@pytest.mark.parametrize("ending", [b"\n", b"\r"])
def test_non_crlf_records_are_rejected_in_bounded_fragments(spark, tmp_path, ending):
    content = as_csv(random_rows(300, ["plain"])).replace(b"\r\n", ending)
    (tmp_path / "file.txt").write_bytes(
        content + b"rest\x1f1\x1fof it\r\n" + b"a\x1f2\x1fb\r\n"
    )
    result = read(spark, tmp_path / "file.txt", block_bytes=500, max_record_bytes=100)
    assert values(result.rows) == [("a", 2, "b")]
    sizes = [len(record) for (record,) in values(result.rejected, "bad_record")]
    assert sum(sizes) == len(content) + len("rest.1.of it..") and max(sizes) <= 100


def test_malformed_values_are_rejected(spark, tmp_path):
    valid_row = ["1.50", "2024-02-15", "7", "2024-02-15 10:00:00"]
    # Synthetic, deliberately corrupted values, as (column index, value) pairs.
    invalid_values = [
        (0, "1,50"),
        (0, "1.999"),
        (1, "2024"),
        (1, "2024-02-15 junk"),
        (1, "2024-02-30"),
    ]
    invalid_values += [
        (2, " 7"),
        (2, "7.0"),
        (2, "99999999999"),
        (3, "2024-02-15"),
        (3, "2024-02-1"),
    ]
    rows = [
        valid_row,
        *[[*valid_row[:i], value, *valid_row[i + 1 :]] for i, value in invalid_values],
    ]
    (tmp_path / "file.txt").write_bytes(as_csv(rows).removesuffix(b"\r\n"))
    result = read(
        spark, tmp_path / "file.txt", "a decimal(10,2), b date, c int, d timestamp_ntz"
    )
    assert values(result.rows) == [
        (Decimal("1.5"), date(2024, 2, 15), 7, datetime(2024, 2, 15, 10))
    ]
    assert result.rejected.count() == len(invalid_values)


@pytest.mark.parametrize("block_bytes", [11, 10**6])
def test_bad_records_are_rejected_without_affecting_adjacent_rows(
    spark, tmp_path, block_bytes
):
    # Synthetic, deliberately corrupted records.
    bad_records = [
        "too\x1f1",
        "too\x1f1\x1fmany\x1ffields",
        "not\x1fone\x1fnumber",
        'stray"quote\x1f1\x1fx',
        'unclosed\x1f1\x1f"quote',
        "",
    ]
    valid_rows = [
        ('line\r\n"break"', number, "x") for number in range(len(bad_records))
    ]
    content = b"".join(
        f"{bad}\r\n".encode() + as_csv([row])
        for bad, row in zip(bad_records, valid_rows)
    )
    (tmp_path / "file.txt").write_bytes(content + b"bad\xff\x1f1\x1fbyte\r\n")

    result = read(spark, tmp_path / "file.txt", block_bytes=block_bytes)
    assert collect_sorted_by_number(result.rows) == valid_rows
    assert result.rows.count() == len(valid_rows)
    rejected_records = [record for (record,) in values(result.rejected, "bad_record")]
    assert rejected_records == sorted([*bad_records, "bad�\x1f1\x1fbyte"])


def test_missing_empty_and_unterminated_files(spark, tmp_path):
    assert read(spark, tmp_path / "*.txt").rows.isEmpty()
    (tmp_path / "empty.txt").touch()
    assert read(spark, tmp_path / "*.txt").rows.isEmpty()
    (tmp_path / "open end 100%.txt").write_bytes(b"a\x1f1\x1fb")
    assert values(read(spark, tmp_path / "*.txt").rows) == [("a", 1, "b")]
