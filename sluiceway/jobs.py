"""Job registry, keyed by name. Each job takes ``(spark, data_dir)`` and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from sluiceway.plans.campaigns import audiences, changes, history, lists
from sluiceway.plans.customers import current, features
from sluiceway.plans.delivery import (
    events,
    expiry,
    groups,
    increments,
    log,
    publishing,
    reconciliation,
    requests,
)
from sluiceway.plans.exports import custom, extracts, monthly, snapshots
from sluiceway.plans.identity import clusters, matching
from sluiceway.plans.models import lapses, prospects
from sluiceway.plans.prospects import conversion, distances, vendors
from sluiceway.plans.quality import billing, links, profile
from sluiceway.plans.subscriptions import backfill, status, subscribers, summaries
from sluiceway.streaming import customers, exports, loads, payments

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        extracts.export_prospects,
        extracts.export_sparse_prospects,
        extracts.export_vendor_customers,
        extracts.export_prospect_customer_mapping,
        extracts.export_feature_signup,
        snapshots.export_mailing_list,
        snapshots.export_campaign_customers,
        monthly.export_subscriber_summary,
        monthly.export_referral_fee_summary,
        monthly.export_subscriber_detail_status,
        custom.export_expiring_prospects,
        requests.decode_export_requests,
        requests.route_export_requests,
        groups.export_group,
        groups.retry_deliveries,
        events.export_outcomes,
        events.export_alerts,
        log.stored_alerts,
        increments.load_archived_lists,
        expiry.purge_prospect_files,
        publishing.encode_delimited_records,
        publishing.publish_single_files,
        reconciliation.reconcile_mailing_lists,
        reconciliation.unannounced_loads,
        status.subscription_status,
        status.subscription_status_changes,
        status.paid_subscriptions,
        summaries.subscriber_summary_counts,
        summaries.referral_summary_counts,
        summaries.referral_fee_totals,
        summaries.payment_reconciliation,
        backfill.monthly_report_backfill,
        subscribers.subscriber_first_acquired,
        subscribers.subscriber_coverage_spells,
        vendors.unified_prospects,
        vendors.vendor_overlap,
        vendors.prospect_key_collisions,
        conversion.prospect_conversion,
        conversion.unconverted_prospects,
        distances.approx_branch_distance_quantiles,
        current.merge_vendor_customers,
        features.active_feature_signups,
        clusters.person_identity_clusters,
        matching.match_people_across_vendors,
        changes.campaign_customer_changes,
        audiences.campaign_audience_counts,
        history.customer_address_history,
        history.load_history,
        lists.mailing_list_turnover,
        lists.mailing_list_recipients,
        lists.approx_list_reach,
        billing.audit_subscriptions,
        billing.audit_payments,
        links.audit_mapping_links,
        profile.profile_prospect_columns,
        prospects.conversion_propensity,
        prospects.estimate_missing_scores,
        lapses.payment_lapse_risk,
        loads.stream_latest_loads,
        customers.stream_customer_upserts,
        payments.stream_paid_subscriptions,
        exports.stream_exports,
        exports.stream_failure_alerts,
    )
}
