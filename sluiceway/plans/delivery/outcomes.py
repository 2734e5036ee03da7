"""Statuses, messages and alerts for export requests.

The status functions return a struct of ``status``, ``message`` and ``reason`` for each routed
request row. ``reason`` is set only for failures.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.schemas import build_schema

ROUTED = "routed"
SUCCESS = "success"
EMPTY = "empty"
UNKNOWN_KEY = "unknown_key"
ERROR = "error"
SKIPPED = "skipped"

STATUS_COLUMNS = ("status", "message", "reason")
# Failure reasons: invalid events, rejections before any step starts, and possibly transient errors.
NON_RETRYABLE_REASONS = ("bad_event", "invalid_tenant")
REJECTION_REASONS = (*NON_RETRYABLE_REASONS, "unknown_key")
TRANSIENT_FAILURE_REASONS = ("unreadable_source", "failed")

# Operators and their log filters rely on the wording of these status messages.
_SUCCESS_MESSAGE = "successful export for FIID: %s and Export Name: %s"
_EMPTY_MESSAGE = "ValueError ('No results to export! FIID: %s Export Name: %s',)"
_UNKNOWN_KEY_MESSAGE = "export_file_key %s not found!"
_BAD_EVENT_MESSAGE = "%s event: %s"
_INVALID_TENANT_MESSAGE = "invalid FIID: %s"
_MISSING_TENANT_MESSAGE = "no readable source for FIID: %s and Export Name: %s"
_NULL_PLACEHOLDER = "None"

OUTCOME_SCHEMA = build_schema(
    "request_id",
    "received_at",
    "requested_fi_id",
    "export_key",
    "step",
    "export_name",
    "bucket",
    "path",
    "status",
    "message",
    "row_count",
)


def _build_status(
    status: str, message: Column | None = None, reason: str | None = None
) -> Column:
    fields = zip(STATUS_COLUMNS, (status, message, reason))
    return F.struct(
        *[F.lit(value).cast("string").alias(name) for name, value in fields]
    )


def _format_message(template: str, *columns: str) -> Column:
    return F.format_string(
        template, *[F.coalesce(name, F.lit(_NULL_PLACEHOLDER)) for name in columns]
    )


def routed() -> Column:
    return _build_status(ROUTED)


def skipped() -> Column:
    return _build_status(SKIPPED)


def bad_event() -> Column:
    return _build_status(
        ERROR, _format_message(_BAD_EVENT_MESSAGE, "event_type", "payload"), "bad_event"
    )


def unknown_key() -> Column:
    return _build_status(
        UNKNOWN_KEY, _format_message(_UNKNOWN_KEY_MESSAGE, "export_key"), "unknown_key"
    )


def invalid_tenant() -> Column:
    return _build_status(
        ERROR,
        _format_message(_INVALID_TENANT_MESSAGE, "requested_fi_id"),
        "invalid_tenant",
    )


def missing_tenant() -> Column:
    message = _format_message(_MISSING_TENANT_MESSAGE, "requested_fi_id", "export_name")
    return _build_status(ERROR, message, "unreadable_source")


def success() -> Column:
    return _build_status(
        SUCCESS, _format_message(_SUCCESS_MESSAGE, "requested_fi_id", "export_name")
    )


def empty() -> Column:
    return _build_status(
        EMPTY,
        _format_message(_EMPTY_MESSAGE, "requested_fi_id", "export_name"),
        "no_rows",
    )


def failure(message: Column) -> Column:
    return _build_status(ERROR, message, "failed")


def build_alert(name: str = "sluiceway", product: str = "exports") -> Column:
    """Build a failed step's JSON alert payload for a notification service."""
    fields = {
        "Error": F.col("message"),
        "FIID": F.col("requested_fi_id"),
        "ExportFileKey": F.col("export_key"),
        "Alarm": F.lit("FAILURE"),
        "Type": F.lit("spark"),
        "Name": F.lit(name),
        "Product": F.lit(product),
    }
    payload = F.struct(*[value.alias(key) for key, value in fields.items()])
    return F.to_json(payload, {"ignoreNullFields": "false"})


def build_alerts(outcomes: DataFrame, name: str, product: str) -> DataFrame:
    """Return one :func:`build_alert` payload per failed request, with the given name and product."""
    return outcomes.filter(F.col("status").isin(EMPTY, UNKNOWN_KEY, ERROR)).select(
        "request_id", "received_at", "status", build_alert(name, product).alias("alert")
    )
