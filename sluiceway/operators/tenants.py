"""Filter multi-tenant tables by tenant."""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tenant IDs are used in paths and database names, so only digits are accepted. Up to 18 digits
# always fit in a bigint.
TENANT_ID_PATTERN = "[0-9]{1,18}"

Tenants = Iterable[int | str] | int | str | None


class MissingTenantError(LookupError):
    """Raised when some of the requested tenants have no readable copy of a table."""

    def __init__(self, table: str, tenants: Iterable[int]) -> None:
        self.table = table
        self.tenants = sorted(tenants)
        super().__init__(
            f"No readable copy of {table} for {', '.join(map(str, self.tenants))}"
        )


def normalize_tenant_ids(tenants: Tenants) -> list[int] | None:
    """Parse one or more tenant IDs into sorted, distinct integers. ``None`` means all tenants."""
    if tenants is None:
        return None
    raw_ids = [tenants] if isinstance(tenants, (int, str)) else list(tenants)
    for tenant in raw_ids:
        if not re.fullmatch(TENANT_ID_PATTERN, str(tenant)):
            raise ValueError(f"Not a tenant id: {tenant!r}")
    return sorted({int(tenant) for tenant in raw_ids})


def filter_by_tenants(df: DataFrame, tenants: Tenants) -> DataFrame:
    """Filter to the given tenants with a predicate that is pushed down to the scan."""
    tenant_ids = normalize_tenant_ids(tenants)
    return df if tenant_ids is None else df.filter(F.col("fi_id").isin(tenant_ids))
