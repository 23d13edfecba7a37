"""End-to-end CLI tests, from initializing an empty directory to publishing an export."""

from __future__ import annotations

from pathlib import Path
from unittest import mock

import pytest

from daymark import Warehouse, cli
from daymark.queries import catalog
from daymark.schemas import DAILY_COLUMNS, KEY
from daymark.session import get_checkpoint_dir
from tests.builders import at, day, list_files_recursively, records


@pytest.fixture
def run(spark, data_dir, tmp_path):
    def run_command(line: str) -> int:
        argv = [*line.split(), f"--data={tmp_path}", "--stamp=2026-01-15T12:00Z"]
        with mock.patch.object(cli, "build_session", return_value=spark):
            return cli.main(argv)

    assert run_command(f"init {data_dir}") == 0
    return run_command


def test_pipeline_runs_from_backfill_to_export(spark, run, tmp_path, capsys):
    for line in [
        "backfill --count 20",
        "backfill-symbols",
        "seed-daily",
        "catch-up 2026-01-14",
        "daily",
        "enqueue-missed 2026-01-10",
        "retry --tolerance-hours 12",
        "restate",
        "compact",
        "export",
    ]:
        assert run(line) == 0, line
    export_path = next(Path(capsys.readouterr().out.split()[-1]).glob("*.csv"))
    assert export_path.read_text().startswith(",".join(DAILY_COLUMNS) + "\n")

    warehouse = Warehouse.at(spark, str(tmp_path))
    assert warehouse.daily.read().join(warehouse.queue.read(), KEY).isEmpty()
    assert run("superseded") == 0
    assert f"{warehouse.daily.path}/snapshot=1" in capsys.readouterr().out.split()


@pytest.mark.parametrize(
    ("line", "written"),
    [
        ("backfill-universe", "price_history.parquet"),
        ("rebuild", "daily_markets.parquet"),
        ("settle", "retry_queue.parquet"),
        ("import-csv queue --adopt", "retry_queue.parquet"),
        ("consolidate", "outputs/consolidated_samples"),
        ("archive", "outputs/price_archive"),
        ("screen", "outputs/rejected_payloads"),
        ("repair", "daily_markets.parquet"),
        ("stream fetch-health", "outputs/fetch_health"),
    ],
)
def test_commands_write_expected_tables(run, tmp_path, line, written):
    assert run(line) == 0
    assert list((tmp_path / written).glob("*/*/_SUCCESS"))


@pytest.mark.parametrize(
    ("line", "name", "key"),
    [
        ("refresh", "dashboard", KEY),
        ("backfill-universe", "backfill_summary", ["id"]),
        ("freeze-universe", "universe", ["id"]),
        ("query retry_plan --save csv", "retry_plan_csv", ["id"]),
    ],
)
def test_csv_output_has_no_duplicates_after_rerun(
    spark, run, tmp_path, line, name, key
):
    assert run(line) == run(line) == 0
    df = spark.read.csv(
        f"{tmp_path}/outputs/{name}", header=True, multiLine=True, escape='"'
    )
    assert df.count() == df.select(*key).distinct().count() > 0


def test_daily_job_appends_to_table_migrated_from_csv(spark, run, tmp_path):
    (tmp_path / "store.csv").write_text("id,date,current_price\nold,2026-01-01,1\n")
    assert run(f"migrate {tmp_path}/absent.csv") == 2
    assert run(f"migrate {tmp_path}/store.csv") == run("daily") == 0
    first, *appended = records(
        Warehouse.at(spark, str(tmp_path)).daily.read(), "row_id", "id"
    )
    assert first == (1, "old") and appended


def test_dry_run_reports_failure_without_writing(run, tmp_path):
    files_before = list_files_recursively(tmp_path)
    assert run("daily --trial --day 2030-01-01") == 1
    assert list_files_recursively(tmp_path) == files_before


def test_missing_table_is_reported_without_traceback(spark, tmp_path, caplog):
    with mock.patch.object(cli, "build_session", return_value=spark):
        assert cli.main(["daily", f"--data={tmp_path}"]) == 2
    assert "no universe at" in caplog.text


def test_help_includes_every_query_docstring(capsys):
    with pytest.raises(SystemExit):
        cli.parse_args(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(query.__doc__ in help_text for query in catalog.get_queries().values())


def test_run_date_defaults_to_utc_date_of_timestamp():
    args = cli.parse_args(["daily", "--data=x", "--stamp=2026-01-15T23:00-05:00"])
    assert (args.day, args.stamp) == (day("2026-01-16"), at("2026-01-16 04:00"))


def test_cluster_requires_explicit_checkpoint_dir():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)
