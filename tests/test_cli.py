from tests.scenarios import SourceDataBuilder
from tests.support import collect_dicts
from tieout import cli


def test_cli_options_configure_policy(spark, tmp_path):
    builder = SourceDataBuilder()
    builder.sale().item["financial_event_id"] = None
    args = [
        "--as-of",
        "2026-01-20",
        "--settlement-days",
        "10",
        "--save-to",
        str(tmp_path / "result"),
    ]
    assert cli.main(["control_settlement_timing", builder.write(tmp_path), *args]) == 0
    (row,) = collect_dicts(spark.read.parquet(str(tmp_path / "result")))
    assert (row["age_days"], row["exception_status"]) == (10, "PENDING")


def test_failed_job_returns_nonzero_exit_code(spark, tmp_path):
    assert cli.main(["build_staging_layer", str(tmp_path)]) == 1


def test_help_lists_all_commands():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.get_commands())
