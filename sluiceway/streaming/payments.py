"""Incrementally maintain exact monthly counts of paid subscriptions from a payment stream.

A separate state table records the (month, subscription) pairs seen so far. Each micro-batch is
deduplicated against the state for only the months it contains, so only new pairs are counted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sluiceway.functions.dates import day_literal
from sluiceway.operators.joins import join_by_size
from sluiceway.plans.subscriptions.rules import (
    filter_valid_payments,
    filter_known_providers,
    with_tenant,
)
from sluiceway.schemas import build_schema
from sluiceway.sinks.merged import MergedTable
from sluiceway.sources.tables import read_tables, stream_table
from sluiceway.streaming.batches import start_foreach_batch
from sluiceway.workspace import new_output_path, checkpoint_eagerly

_PAID_MONTH_KEY = ["period_date", "subscription_id"]
_COUNTS_SCHEMA = (
    "period_date date, fi_id bigint, provider_id bigint, "
    "paid_subscriptions bigint, last_payment_date date"
)


def paid_counts_table(spark: SparkSession, path: str) -> MergedTable:
    """Return the table of paid counts and last payment dates per month, tenant and provider."""
    return MergedTable(
        spark,
        f"{path}/paid_counts",
        StructType.fromDDL(_COUNTS_SCHEMA),
        _merge_paid_counts,
    )


def _paid_months_table(spark: SparkSession, path: str) -> MergedTable:
    return MergedTable(
        spark,
        f"{path}/paid_months",
        build_schema(*_PAID_MONTH_KEY),
        sort_by=_PAID_MONTH_KEY,
    )


def _merge_paid_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("period_date", "fi_id", "provider_id").agg(
        F.sum("paid_subscriptions").alias("paid_subscriptions"),
        F.max("last_payment_date").alias("last_payment_date"),
    )


def _flag_new_paid_months(payments: DataFrame, state_df: DataFrame) -> DataFrame:
    """Return one row per subscription and month, flagged ``is_new`` if not in ``state_df``."""
    paid_df = payments.groupBy(*_PAID_MONTH_KEY).agg(
        F.max("payment_date").alias("last_payment_date")
    )
    (months,) = payments.agg(F.collect_set("period_date")).first()
    pruned_state_df = state_df.filter(
        F.col("period_date").isin(*map(day_literal, months))
    )
    # Semi-join first so that a small batch can be broadcast against the state table.
    seen_df = pruned_state_df.join(paid_df, _PAID_MONTH_KEY, "left_semi")
    return paid_df.join(
        seen_df.withColumn("is_new", F.lit(False)), _PAID_MONTH_KEY, "left"
    ).fillna(True)


def track_paid_subscriptions(
    payments: DataFrame,
    subscriptions: DataFrame,
    providers: DataFrame,
    path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains :func:`paid_counts_table`. Only ``payments`` is a stream."""
    state_table = _paid_months_table(payments.sparkSession, path)
    counts_table = paid_counts_table(payments.sparkSession, path)
    eligible_subscriptions = filter_known_providers(
        with_tenant(subscriptions), providers
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        paid_df = checkpoint_eagerly(
            _flag_new_paid_months(batch_df, state_table.read())
        )
        updates_df = join_by_size(eligible_subscriptions, paid_df, ["subscription_id"])
        # Merge the counts first: once the state is committed, a retry would find no new rows.
        counts_table.merge(
            updates_df.withColumn("paid_subscriptions", F.col("is_new").cast("int")),
            batch_id,
        )
        state_table.merge(paid_df.filter("is_new"), batch_id)

    valid_payments = filter_valid_payments(payments).select(
        F.last_day("payment_date").alias("period_date"),
        "subscription_id",
        "payment_date",
    )
    return start_foreach_batch(valid_payments, path, process_batch, every)


def stream_paid_subscriptions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new payments and return paid subscription counts per month, tenant and provider."""
    path = output_dir or new_output_path(spark, "paid-subscriptions")
    static_tables = read_tables(spark, data_dir, "subscriptions", "providers")
    payments = stream_table(spark, data_dir, "payments")
    track_paid_subscriptions(payments, *static_tables, path).awaitTermination()
    return paid_counts_table(spark, path).read()
