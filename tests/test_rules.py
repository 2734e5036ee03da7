"""Tests for scalar transformation rules against hand-computed expected values."""

import base64
import hashlib
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from sluiceway.clock import RunTime
from sluiceway.functions import people
from sluiceway.functions.dates import month_end, month_index, year_month_or_null
from sluiceway.functions.identifiers import fallback_key, hashed_person_id
from sluiceway.functions.terms import parse_term_months
from sluiceway.functions.text import normalize_for_comparison, has_text
from sluiceway.plans.subscriptions.status import list_statuses
from tests.tables import make_df, values


def evaluate_expression(spark, expression, cases: dict) -> dict:
    df = spark.createDataFrame([(text,) for text in cases], "text string")
    return dict(df.select("text", expression).collect())


def test_parse_term_months_extracts_leading_integer(spark):
    cases = {
        "12 months": 12,
        "3.9": 3,
        " 6": 6,
        "+18": 18,
        "-2": -2,
        "1e2": 1,
        "monthly": 0,
        "term 12": 0,
        "-": 0,
        "": 0,
        None: 0,
        "1\n2": 1,
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
    }
    assert evaluate_expression(spark, parse_term_months("text"), cases) == cases


def test_subscription_status_at_term_boundaries(spark):
    cases = [
        ("1999-02-15", "12", date(2000, 2, 15), "INACTIVE"),
        ("1999-02-16", "12", date(2000, 2, 16), "ACTIVE"),
        ("2000-01-31", "1", date(2000, 2, 29), "ACTIVE"),
        ("2000-02-01", None, date(2000, 2, 1), "ACTIVE"),
        ("2001-01-01", None, date(2001, 1, 1), "ACTIVE"),
        ("2000-03-01", "-2", date(2000, 1, 1), "INACTIVE"),
        ("1999-12-31", "96000", date(9999, 12, 31), "ACTIVE"),
        ("1999-12-31", "96001", None, "INACTIVE"),
        (None, "12", None, "INACTIVE"),
    ]
    rows = [
        {"subscription_id": subscription_id, "effective_date": start, "term": term}
        for subscription_id, (start, term, _, _) in enumerate(cases)
    ]
    result = list_statuses(
        make_df(spark, "subscriptions", rows), RunTime.parse("2000-02-15 12:00")
    )
    assert values(result, "subscription_id", "end_date", "current_status") == [
        (subscription_id, end, status)
        for subscription_id, (_, _, end, status) in enumerate(cases)
    ]


def test_year_month_accepts_zero_month_or_day(spark):
    cases = {
        "2019-03-15": "201903",
        "2018-05-00": "201805",
        "2018-00-00": "201800",
        "0000-00-00": None,
        "2019-03-15\n": None,
        "": None,
        None: None,
    }
    assert evaluate_expression(spark, year_month_or_null(F.col("text")), cases) == cases


def test_has_text_trims_only_spaces(spark):
    cases = {None: False, "": False, "  ": False, "\t": True, " a": True}
    assert evaluate_expression(spark, has_text("text"), cases) == cases


def test_normalization_only_lowercases_and_trims_trailing_spaces(spark):
    cases = {"BASIC  ": "basic", " Basic": " basic", "SÉCURITÉ": "sécurité", None: None}
    assert evaluate_expression(spark, normalize_for_comparison("text"), cases) == cases


@pytest.mark.parametrize("line_breaks", ["true", "false"])
def test_hashed_person_id(spark, settings, line_breaks):
    def expected_hash(text):
        encoded = base64.encodebytes(hashlib.sha256(text.encode()).hexdigest().encode())
        return encoded.decode().strip().replace("\n", "_")

    cases = {text: expected_hash(text) for text in ("abc", "", "é😀")} | {None: None}
    with settings({"spark.sql.chunkBase64String.enabled": line_breaks}):
        assert (
            evaluate_expression(spark, hashed_person_id(F.lit(None), "text"), cases)
            == cases
        )
    assert cases["abc"].endswith("NjFm_MjAwMTVhZA==")


def test_fallback_key_replaces_only_nulls(spark):
    cases = {None: "7V1", "": "", "k": "k"}
    assert (
        evaluate_expression(spark, fallback_key("text", F.lit(7), F.lit("V1")), cases)
        == cases
    )


def test_month_index_converts_to_month_end(spark):
    cases = {
        "2024-02-10": date(2024, 2, 29),
        "1900-02-01": date(1900, 2, 28),
        None: None,
    }
    assert (
        evaluate_expression(
            spark, month_end(month_index(F.col("text").cast("date"))), cases
        )
        == cases
    )


def test_normalizes_names_to_first_last_order(spark):
    # All names are fictional.
    cases = {
        "Quill, Ada": "ada quill",
        "Quill Jr., Ada B": "ada b quill jr",
        "Quill, Ada, Jr.": "ada quill jr",
        "Ada Quill, III": "ada quill iii",
        'ADA "Pip" O\'Quíll': "ada oquill",
        "Adéle\tQuill": "adele quill",
        "瀬霧": "瀬霧",
        None: "",
    }
    assert (
        evaluate_expression(
            spark, people.plain_words(people.normalize_name_order(F.col("text"))), cases
        )
        == cases
    )


@pytest.mark.parametrize(
    ("text", "last_day"),
    [("2000-02-15", 29), ("1900-02-15", 28), ("2023-12-31 23:59:59", 31)],
)
def test_run_time_month_end_is_last_day_of_month(text, last_day):
    assert RunTime.parse(text).month_end.day == last_day


def test_run_time_converts_to_utc_and_truncates_to_seconds():
    assert RunTime.parse("2024-02-29 20:00:00.7-08:00").at == datetime(2024, 3, 1, 4)


def test_plus_months_clamps_to_month_end():
    assert RunTime.parse("2024-03-31").plus_months(-1).day == date(2024, 2, 29)
    assert RunTime.parse("2024-01-15").plus_months(-2).day == date(2023, 11, 15)
