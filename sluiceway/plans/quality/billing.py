"""Audit subscriptions and payments that the monthly reports drop, default or reinterpret."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.text import has_text
from sluiceway.operators.joins import join_lookup
from sluiceway.sources.tables import read_tables

_PAYMENT_COLUMNS = ("payment_id", "subscription_id", "payment_date")


def _with_issues(df: DataFrame, **checks: Column) -> DataFrame:
    """Emit each row once per check whose condition is true, with the check name as ``issue``."""
    issues = F.array(*[F.when(condition, issue) for issue, condition in checks.items()])
    return df.withColumn("issue", F.explode(issues)).filter(F.col("issue").isNotNull())


def find_subscription_issues(
    subscriptions: DataFrame, providers: DataFrame
) -> DataFrame:
    """Return one row per subscription and issue, omitting valid subscriptions.

    A term is irregular unless it consists solely of one to four digits.
    """
    provider_lookup = providers.select(
        "provider_id", "provider_name", F.lit(True).alias("found")
    )
    has_provider = F.col("found").isNotNull()
    term = F.col("term")
    return _with_issues(
        join_lookup(subscriptions, provider_lookup, ["provider_id"], "left"),
        blank_subscriber=~has_text("subscriber_id"),
        unknown_provider=~has_provider,
        null_tenant=F.col("fi_id").isNull(),
        null_level=has_provider
        & (F.col("provider_name").isNull() | F.col("product_type").isNull()),
        null_effective_date=F.col("effective_date").isNull(),
        irregular_term=term.isNull() | ~term.rlike(r"^[0-9]{1,4}\z"),
    ).select("subscription_id", "issue", "fi_id")


def find_payment_issues(payments: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return one row per distinct payment row and issue, counting identical rows in ``copies``.

    Offending IDs are aggregated first and then looked up to avoid skew: a window or a plain join
    would send all rows for a group subscription or a placeholder ID to a single task.
    """
    unknown_subscription_ids = (
        payments.select("subscription_id", F.lit(True).alias("is_unknown"))
        .unionByName(
            subscriptions.select("subscription_id", F.lit(False).alias("is_unknown"))
        )
        .groupBy("subscription_id")
        .agg(F.every("is_unknown").alias("is_unknown"))
        .filter("is_unknown")
    )
    duplicate_payment_ids = (
        payments.filter(has_text("payment_id"))
        .groupBy("payment_id")
        .agg((F.count("*") > 1).alias("is_repeated"))
        .filter("is_repeated")
    )
    flagged = join_lookup(
        payments, unknown_subscription_ids, ["subscription_id"], "left"
    )
    flagged = join_lookup(flagged, duplicate_payment_ids, ["payment_id"], "left")
    issues = _with_issues(
        flagged,
        blank_payment_id=~has_text("payment_id"),
        unknown_subscription=F.col("subscription_id").isNull() | F.col("is_unknown"),
        null_payment_date=F.col("payment_date").isNull(),
        repeated_payment_id=F.col("is_repeated"),
    )
    return issues.groupBy(*_PAYMENT_COLUMNS, "issue").agg(F.count("*").alias("copies"))


def audit_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per subscription and issue that makes reports drop, default or reinterpret it."""
    return find_subscription_issues(
        *read_tables(spark, data_dir, "subscriptions", "providers")
    )


def audit_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments that the reports cannot use or that appear to be duplicates."""
    return find_payment_issues(
        *read_tables(spark, data_dir, "payments", "subscriptions")
    )
