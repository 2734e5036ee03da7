"""Tests for exports defined by a SQL file and a catalog row."""

import pytest

from sluiceway.plans.delivery.groups import export_group
from sluiceway.workspace import union_in_groups
from tests.tables import make_catalog_step, read_folder_contents, values, write_tables

PROSPECT_ROWS = [
    {
        "fi_id": tenant,
        "branch_id": branch,
        "score": score,
        "data_load_date": f"2024-02-{day}",
    }
    for tenant, branch, score, day in [
        (1, "a", 5, 10),
        (1, "", 7, 10),
        (1, None, 6, 10),
        (1, "later", 1, 16),
        (2, "b", 3, 12),
        (3, "c", 9, 20),
    ]
]


def run_export_requests(
    spark, base_dir, query, sql_dir=None, tenants=None, **step_config
) -> tuple[list, dict]:
    step_config = {"prefix": "{export_file_key}/{query_name}/{fi_id}", **step_config}
    catalog = [make_catalog_step("key", 1, "name", query, **step_config)]
    data_dir = write_tables(
        base_dir / "data", export_catalog=catalog, prospects=PROSPECT_ROWS
    )
    outcomes = export_group(
        spark,
        data_dir,
        tenants=tenants,
        output_dir=f"{base_dir}/out",
        statements=sql_dir,
    )
    files = read_folder_contents(base_dir / "out" / "archive-prod-west")
    records = {
        path: sorted(data.decode().split("\r\n")[:-1]) for path, data in files.items()
    }
    return [
        status for _, status in values(outcomes, "requested_fi_id", "status")
    ], records


def test_single_plan_exports_all_tenants_with_all_ten_parameters(
    spark, tmp_path, caplog
):
    vendor = "x' OR ':env"
    statuses, files = run_export_requests(
        spark, tmp_path, "branch_counts.sql", vendor=vendor
    )
    assert (
        statuses == ["success", "success", "empty"]
        and "file by file" not in caplog.text
    )

    def make_record(branch, row_count, tenant):
        run_params = ("2024-02-15", "prod", "west", "2024-02-15 18:00:00", "2024-02-29")
        catalog_params = ("name", "branch_counts.sql", "key", vendor)
        return "\x1f".join([branch, row_count, tenant, *catalog_params, *run_params])

    assert files == {
        "key/branch_counts.sql/1/name.txt": [
            make_record("", "2", "1"),
            make_record("a", "1", "1"),
        ],
        "key/branch_counts.sql/2/name.txt": [make_record("b", "1", "2")],
    }


@pytest.mark.parametrize(
    "sql",
    [
        "SELECT max(score), ':fi_id' FROM {prospects}; ",
        "SELECT score, ':fi_id' FROM {prospects} "
        "WHERE score = (SELECT max(score) FROM {prospects})",
    ],
)
def test_statement_is_scoped_per_tenant_in_multi_tenant_export(spark, tmp_path, sql):
    (tmp_path / "best.sql").write_text(sql)
    _, files = run_export_requests(
        spark, tmp_path, "best.sql", str(tmp_path), prefix="{fi_id}"
    )
    assert files == {
        f"{tenant}/name.txt": [f"{max_score}\x1f:fi_id"]
        for tenant, max_score in [(1, 7), (2, 3), (3, 9)]
    }


def test_rejects_path_traversal_in_catalog_query(spark, tmp_path):
    (tmp_path / "outside.sql").write_text("SELECT 1 FROM {prospects}")
    assert run_export_requests(
        spark, tmp_path, "../outside.sql", f"{tmp_path}/data", 1
    ) == (["error"], {})


def test_union_in_groups_limits_query_plan_size(spark):
    df = union_in_groups((spark.range(n, n + 1) for n in range(7)), group_size=3)
    assert values(df) == [(n,) for n in range(7)]
    assert df._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 2
