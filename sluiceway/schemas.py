"""Schema definitions for the source tables and delivery files.

Delivery files have no header, so consumers depend on column order.
Timestamps are ``timestamp_ntz`` in UTC. Codes are strings to preserve leading zeros.
"""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# A column has the same type in every schema. Unlisted columns default to string.
_COLUMNS_BY_TYPE = {
    LongType(): (
        "fi_id",
        "subscription_id",
        "provider_id",
        "request_id",
        "quantity",
        "row_count",
    ),
    IntegerType(): ("score", "decile", "age", "step"),
    DecimalType(10, 2): ("distance_to_branch",),
    DecimalType(10, 4): ("referral_rate",),
    DateType(): (
        "expiration_date",
        "active_start_date",
        "active_end_date",
        "effective_date",
        "payment_date",
        "period_date",
        "first_acquired_date",
    ),
    TimestampNTZType(): (
        "data_load_date",
        "load_date_time",
        "created_date",
        "modified_date",
        "deleted_date",
        "received_at",
        "file_creation_date_time",
    ),
}
_TYPE_BY_COLUMN = {
    name: data_type for data_type, names in _COLUMNS_BY_TYPE.items() for name in names
}


def build_schema(*names: str) -> StructType:
    """Build a schema from the given column names, preserving their order."""
    return StructType(
        [StructField(name, _TYPE_BY_COLUMN.get(name, StringType())) for name in names]
    )


# Keys are scoped to a tenant.
PROSPECT_KEY = ("fi_id", "prospect_key")
CUSTOMER_KEY = ("fi_id", "customer_key")
# Date part of load_date_time; an optional partition column for landed snapshot tables.
LOAD_DATE = "load_date"
# Dates stored as strings because the day, month or entire value may be zero.
STRING_DATE_COLUMNS = ("move_date",)

NAME = ("full_name", "first_name", "middle_name", "last_name")
ADDRESS_COLUMNS = (
    "address_1",
    "address_2",
    "city",
    "state",
    "zipcode",
    "zipcode_extended",
    "delivery_point_bar_code",
    "carrier_route_code",
    "line_of_travel",
)
MOVE_COLUMNS = ("move_flag", "move_date", "drop_flag")
HOUSEHOLD_COLUMNS = (
    "advantage_target_narrow_band_income",
    "advantage_target_income_indicator",
    "house_hold_type_code",
    "geo_code_census_tract_block_number_area",
    "geo_code_block_group",
    "geo_code_census_state_code",
    "geo_code_census_county_code",
    "geo_code_neilsen_county_size_code",
    "geo_code_dma_code",
    "advantage_dwelling_type",
    "advantage_dwelling_type_indicator",
)
SCORING_COLUMNS = ("time_zone", "score", "wireless_flag", "decile", "phone_number")
CAMPAIGN_COLUMNS = (
    "cm_birthday",
    "cm_anniversary",
    "cm_welcome",
    "cm_adoption",
    "cm_retention",
    "cm_cross_sell_email",
    "cm_cross_sell_direct",
    "cm_cross_sell_win_back",
    "cm_cross_sell_k_protect",
)

_POSTAL_COLUMNS = (*NAME, "suffix", *ADDRESS_COLUMNS)
_PROSPECT_ID_COLUMNS = (
    "prospect_key",
    "fi_id",
    "branch_id",
    "master_person_id",
    "email",
)
_COLUMNS_BEFORE_AGE = (
    *_PROSPECT_ID_COLUMNS,
    "email_append_flag",
    *_POSTAL_COLUMNS,
    *MOVE_COLUMNS,
    *HOUSEHOLD_COLUMNS,
)
_COLUMNS_AFTER_AGE = ("distance_to_branch", *SCORING_COLUMNS, "expiration_date")
_VENDOR_CUSTOMER_COLUMNS = (
    "fi_id",
    "customer_key",
    "master_person_id",
    *_POSTAL_COLUMNS,
    *MOVE_COLUMNS,
    "email",
    "email_append_flag",
)
_CONTACT_COLUMNS = (
    "customer_key",
    "fi_id",
    "master_person_id",
    *_POSTAL_COLUMNS,
    "email",
    "phone_number",
)
_VENDOR_LOAD_COLUMNS = ("vendor_person_id", "data_load_date", "vendor_file_name")
_VENDOR_LINEAGE_COLUMNS = ("vendor_name", "vendor_person_id", "load_date")
CREATED_AT = "file_creation_date_time"

SOURCE_TABLES = {
    "prospects": build_schema(
        *_COLUMNS_BEFORE_AGE,
        "individual_age_ccyymm",
        *_COLUMNS_AFTER_AGE,
        *_VENDOR_LOAD_COLUMNS,
    ),
    "sparse_prospects": build_schema(
        *_PROSPECT_ID_COLUMNS,
        *NAME,
        *ADDRESS_COLUMNS,
        "age",
        "distance_to_branch",
        "expiration_date",
        "vendor_person_id",
        "data_load_date",
    ),
    "vendor_customers": build_schema(*_VENDOR_CUSTOMER_COLUMNS, *_VENDOR_LOAD_COLUMNS),
    "prospect_customer_mapping": build_schema(
        "prospect_key", "customer_key", "fi_id", "data_load_date"
    ),
    "campaign_customers": build_schema(
        *_CONTACT_COLUMNS, *CAMPAIGN_COLUMNS, "vendor_person_id", "load_date_time"
    ),
    "mailing_list": build_schema(
        "list_id", "customer_key", "list_name", "fi_id", "load_date_time"
    ),
    "feature_signup": build_schema(
        "fi_id",
        "feature_name",
        "active_start_date",
        "active_end_date",
        "created_date",
        "modified_by",
        "modified_date",
        "feature_signupcol",
        "deleted_by",
        "deleted_date",
    ),
    "subscriptions": build_schema(
        "subscription_id",
        "subscriber_id",
        "provider_id",
        "product_type",
        "fi_id",
        "effective_date",
        "term",
    ),
    "providers": build_schema(
        "provider_id", "provider_reference", "provider_name", "referral_rate"
    ),
    "payments": build_schema("payment_id", "subscription_id", "payment_date"),
    "export_requests": build_schema("request_id", "received_at", "payload"),
    "export_catalog": build_schema(
        "export_key",
        "step",
        "export_name",
        "vendor",
        "query_name",
        "source_database",
        "source_cluster",
        "bucket_template",
        "prefix_template",
    ),
}

# Tables stored in a separate database for each tenant.
PER_TENANT_TABLES = (
    "prospects",
    "sparse_prospects",
    "vendor_customers",
    "prospect_customer_mapping",
)

# Column used to range-partition database reads of each large table.
SPLIT_KEYS = {
    "prospects": "prospect_key",
    "sparse_prospects": "vendor_person_id",
    "vendor_customers": "customer_key",
    "prospect_customer_mapping": "prospect_key",
    "campaign_customers": "customer_key",
    "mailing_list": "customer_key",
    "subscriptions": "subscription_id",
    "payments": "payment_id",
}

# Both vendors' prospect files share a 46-column layout. They differ only in column 35:
# birth year and month for the main vendor, age in years for the other.
PROSPECT_FILE = build_schema(
    *_COLUMNS_BEFORE_AGE,
    "individual_age_ccyymm",
    *_COLUMNS_AFTER_AGE,
    *_VENDOR_LINEAGE_COLUMNS,
    CREATED_AT,
)
SPARSE_PROSPECT_FILE = build_schema(
    *_COLUMNS_BEFORE_AGE,
    "age",
    *_COLUMNS_AFTER_AGE,
    *_VENDOR_LINEAGE_COLUMNS,
    CREATED_AT,
)
VENDOR_CUSTOMER_FILE = build_schema(
    *_VENDOR_CUSTOMER_COLUMNS, *_VENDOR_LINEAGE_COLUMNS, CREATED_AT
)
MAPPING_FILE = build_schema(
    "prospect_key", "customer_key", "fi_id", "vendor_name", "load_date", CREATED_AT
)
FEATURE_SIGNUP_FILE = SOURCE_TABLES["feature_signup"]
MAILING_LIST_FILE = build_schema("customer_key", "list_name", "fi_id", "load_date_time")
CAMPAIGN_CUSTOMER_FILE = build_schema(
    *_CONTACT_COLUMNS,
    "vendor",
    *CAMPAIGN_COLUMNS,
    "vendor_person_id",
    "load_date_time",
    CREATED_AT,
)
SUBSCRIBER_SUMMARY_FILE = build_schema(
    "period_date",
    "fi_id",
    "provider_reference",
    "provider_name",
    "subscription_level",
    "referral_rate",
    "quantity",
    CREATED_AT,
)
REFERRAL_SUMMARY_FILE = build_schema(
    "period_date", "fi_id", "subscription_level", "quantity", CREATED_AT
)
SUBSCRIBER_DETAIL_FILE = build_schema(
    "period_date",
    "fi_id",
    "subscriber_reference",
    "first_acquired_date",
    "current_status",
    "subscription_level",
    CREATED_AT,
)

UNIFIED_PROSPECTS = build_schema(
    *_COLUMNS_BEFORE_AGE,
    "individual_age_ccyymm",
    "age",
    *_COLUMNS_AFTER_AGE,
    *_VENDOR_LINEAGE_COLUMNS,
)
