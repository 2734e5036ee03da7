"""Parse export events and route the requests to their sources and output paths."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.dates import format_timestamp
from sluiceway.functions.evaluation import with_pushdown_barrier
from sluiceway.operators.joins import join_lookup
from sluiceway.operators.tenants import TENANT_ID_PATTERN
from sluiceway.plans.delivery import outcomes
from sluiceway.sources.tables import read_table

# The source field of a scheduled event. Any case-insensitive substring of it also matches.
SCHEDULER_EVENT_SOURCE = "aws.events"

_ENVELOPE_SCHEMA = (
    "source string, FIID string, Table string, Records string, invalid string"
)
_FIRST_MESSAGE_JSON_PATH = "$.Records[0].Sns.Message"
_MESSAGE_SCHEMA = "FIID string, Table string, invalid string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "invalid",
}


@dataclass(frozen=True)
class Deployment:
    """Values for the ``{env}`` and ``{region}`` placeholders in catalog templates."""

    env: str = "prod"
    region: str = "west"


def _parse_strict_json(text: Column, schema: str) -> Column:
    """Parse a single JSON value, rejecting trailing content that ``from_json`` would ignore."""
    is_single_value = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return with_pushdown_barrier(
        F.when(is_single_value, F.from_json(text, schema, _STRICT_JSON_OPTIONS))
    )


def decode_requests(events: DataFrame) -> DataFrame:
    """Parse events into one row per request, deduplicating redelivered events.

    ``event_type`` is ``scheduled``, ``notification`` (only the first record is used), ``unknown``
    or ``malformed``. The last two keep their ``payload``, so that a bad event is reported rather
    than failing the job. ``requested_fi_id`` is the raw tenant ID from the event.
    """
    event, message = F.col("event"), F.col("message")
    parsed_events = events.withColumn(
        "event", _parse_strict_json(F.col("payload"), _ENVELOPE_SCHEMA)
    ).withColumn(
        "message",
        _parse_strict_json(
            F.get_json_object("payload", _FIRST_MESSAGE_JSON_PATH), _MESSAGE_SCHEMA
        ),
    )
    event_type = (
        F.when(event.isNull() | event["invalid"].isNotNull(), "malformed")
        .when(
            F.lit(SCHEDULER_EVENT_SOURCE).contains(F.lower(event["source"])),
            "scheduled",
        )
        .when(
            event["Records"].isNull() | event["Records"].isin("", "[]", "{}"), "unknown"
        )
        .when(message.isNull() | message["invalid"].isNotNull(), "malformed")
        .otherwise("notification")
    )
    is_scheduled, is_notification = (
        F.col("event_type") == type_name for type_name in ("scheduled", "notification")
    )

    def get_request_field(name: str) -> Column:
        return F.when(is_scheduled, event[name]).when(is_notification, message[name])

    return (
        parsed_events.withColumn("event_type", event_type)
        .select(
            "request_id",
            "received_at",
            "event_type",
            get_request_field("FIID").alias("requested_fi_id"),
            get_request_field("Table").alias("export_key"),
            F.when(~is_scheduled & ~is_notification, F.col("payload")).alias("payload"),
        )
        .distinct()
    )


def is_per_tenant() -> Column:
    """Return whether a catalog step writes a separate file for each tenant."""
    return F.concat("bucket_template", "prefix_template").contains("{fi_id}")


def route_requests(
    requests: DataFrame, catalog: DataFrame, deployment: Deployment
) -> DataFrame:
    """Return one row per request and catalog step, with source and destination resolved.

    A request's ``run_at`` is the time it was received, so a replay writes to the same dated path.
    ``status`` is ``routed``, or a failure status with a ``message`` saying why the step cannot run.
    ``fi_id`` is null for a step that covers all tenants, regardless of the requested tenant.
    """
    requested_tenant = F.col("requested_fi_id")
    valid_tenant = F.when(
        is_per_tenant() & requested_tenant.rlike(rf"^{TENANT_ID_PATTERN}\z"),
        requested_tenant,
    )
    steps = join_lookup(requests, catalog, ["export_key"], "left").withColumn(
        "fi_id", valid_tenant.cast("bigint")
    )
    routing_status = (
        F.when(F.col("event_type").isin("unknown", "malformed"), outcomes.bad_event())
        .when(F.col("step").isNull(), outcomes.unknown_key())
        .when(is_per_tenant() & F.col("fi_id").isNull(), outcomes.invalid_tenant())
        .otherwise(outcomes.routed())
    )

    received_date = F.col("received_at").cast("date")
    template_values = {
        "fi_id": F.coalesce(F.col("fi_id").cast("string"), F.lit("")),
        "export_name": F.col("export_name"),
        "query_name": F.col("query_name"),
        "export_file_key": F.col("export_key"),
        "vendor": F.col("vendor"),
        "env": F.lit(deployment.env),
        "region": F.lit(deployment.region),
        "date": received_date.cast("string"),
        "creation_date_time": format_timestamp(F.col("received_at")),
        "current_month_last_date": F.last_day(received_date).cast("string"),
    }

    def render_template(template: Column) -> Column:
        for name, value in template_values.items():
            template = F.replace(template, F.lit(f"{{{name}}}"), value)
        return F.when(F.col("verdict.status") == outcomes.ROUTED, template)

    return steps.withColumn("verdict", routing_status).select(
        "request_id",
        "received_at",
        "requested_fi_id",
        "export_key",
        "step",
        "export_name",
        "query_name",
        "fi_id",
        F.col("received_at").alias("run_at"),
        "source_cluster",
        render_template(F.col("source_database")).alias("source_database"),
        render_template(F.col("bucket_template")).alias("bucket"),
        render_template(F.concat("prefix_template", F.lit("/{export_name}.txt"))).alias(
            "path"
        ),
        "verdict.status",
        "verdict.message",
        "verdict.reason",
        *[template_values[name].alias(name) for name in ("vendor", "env", "region")],
    )


def decode_export_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the export events, flagging unknown or malformed ones."""
    return decode_requests(read_table(spark, data_dir, "export_requests"))


def route_export_requests(
    spark: SparkSession, data_dir: str, deployment: Deployment = Deployment()
) -> DataFrame:
    """Return the files requested by each export event, with their step numbers, sources and paths."""
    catalog = read_table(spark, data_dir, "export_catalog")
    routed_steps = route_requests(
        decode_export_requests(spark, data_dir), catalog, deployment
    )
    return routed_steps.drop("reason", "vendor", "env", "region")
