"""Fallback identifiers for vendor person records that have no internal id."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Person ids are base64 strings with the line break after 76 characters replaced by an underscore.
_BASE64_LINE_LENGTH = 76
_BASE64_LINE_SEPARATOR = "_"


def fallback_key(
    key: Column | str, tenant_id: Column, vendor_id: Column | str
) -> Column:
    """Return ``key`` or, if it is null, the tenant id concatenated with ``vendor_id``."""
    return F.coalesce(key, F.concat(tenant_id.cast("string"), vendor_id))


def hashed_person_id(person_id: Column | str, vendor_id: Column | str) -> Column:
    """Return ``person_id`` or, if it is null, the base64-encoded hex SHA-256 of ``vendor_id``."""
    encoded = F.base64(F.sha2(vendor_id, 256).cast("binary"))
    # Whether Spark line-wraps base64 output depends on a session setting.
    unwrapped = F.replace(encoded, F.lit("\r\n"), F.lit(""))
    return F.coalesce(
        person_id,
        F.overlay(unwrapped, F.lit(_BASE64_LINE_SEPARATOR), _BASE64_LINE_LENGTH + 1, 0),
    )
