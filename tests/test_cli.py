import pytest

from sluiceway.cli import build_parser, main
from sluiceway.clock import RunTime
from sluiceway.plans.delivery.requests import Deployment
from tests.tables import write_tables


def test_saves_export_in_delimited_format(spark, tmp_path):
    mapping_rows = [{"fi_id": tenant, "prospect_key": "p"} for tenant in (1, 2)]
    data_dir = write_tables(tmp_path / "data", prospect_customer_mapping=mapping_rows)
    options = [
        "--run",
        "2030-01-02T03:04:05",
        "--tenants",
        "2",
        "--format",
        "delimited",
    ]
    main(
        [
            "export_prospect_customer_mapping",
            data_dir,
            *options,
            f"--save={tmp_path}/out",
        ],
        spark,
    )
    (part_file,) = (tmp_path / "out").glob("part-*")
    assert (
        part_file.read_bytes() == b"p\x1f\x1f2\x1fFICO\x1f\x1f2030-01-02 03:04:05\r\n"
    )


def test_prints_result_without_save_option(spark, sample_dir, capsys):
    main(["audit_subscriptions", sample_dir], spark)
    assert "irregular_term" in capsys.readouterr().out


def test_run_time_defaults_to_now():
    before = RunTime.now()
    args = build_parser().parse_args(["subscription_status", "tables"])
    assert before.at <= args.run.at <= RunTime.now().at


def test_job_that_writes_files_requires_output_dir():
    command = ["stream_exports", "tables", "--deployment", "test/east"]
    with pytest.raises(SystemExit):
        build_parser().parse_args(command)
    args = build_parser().parse_args([*command, "--output-dir", "archive"])
    assert args.deployment == Deployment("test", "east")
