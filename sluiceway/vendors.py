"""Vendor labels that downstream consumers of the exported files depend on."""

# Vendor names as written to exported records.
MAIN_VENDOR = "FICO"
SPARSE_VENDOR = "Acxiom"
CAMPAIGN_VENDOR = "livetech"

# The provider whose subscribers are listed in the monthly detail report.
DETAIL_PROVIDER = "Experian"

# The tag that the campaign vendor adds to list names. It must not be exposed to consumers.
LIST_NAME_TAG = "[Entity]"
