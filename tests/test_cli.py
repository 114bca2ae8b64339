from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from coldspot import cli
from tests.support import day, stored


def parse_args(command_line: str) -> dict:
    return vars(cli.build_parser().parse_args(command_line.split()))


def test_options_are_parsed_as_job_parameter_types():
    options = parse_args(
        "stream_revision_alerts in --output-dir out --tolerance 0.1 --files-per-batch 3"
    )
    assert (options["tolerance"], options["files_per_batch"], options["interval"]) == (
        Decimal("0.1"),
        3,
        None,
    )
    options = parse_args(
        "scheduled_refresh in --output-dir out --run-date 2026-01-02 --reload-changed --no-strict"
    )
    assert (options["run_date"], options["reload_changed"], options["strict"]) == (
        date(2026, 1, 2),
        True,
        False,
    )


def test_scheduled_refresh_defaults_to_current_date_and_strict_mode():
    start_date = datetime.now(UTC).date()
    options = parse_args("scheduled_refresh in --output-dir out")
    assert options["run_date"] >= start_date and options["strict"]


def test_write_job_requires_output_dir(capsys):
    with pytest.raises(SystemExit):
        parse_args("load_gas_price in")
    assert "--output-dir" in capsys.readouterr().err


def test_all_jobs_are_listed_in_help_and_readme():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    usage = cli.build_parser().format_help()
    assert [
        name
        for name in cli.find_jobs()
        if f"`{name}`" not in readme or name not in usage
    ] == []


def test_job_result_is_printed_and_saved(spark, tables, tmp_path, capsys):
    input_dir = tables(fact_gas_price=[("2026-03-02", 3, 1), ("2026-03-03", 4, 1)])
    cli.main(
        ["weekly_price_rollup", input_dir, "--save-to", str(tmp_path / "weeks.parquet")]
    )
    assert stored(tmp_path, "weeks", "week_end, mean_price") == [
        (day("2026-03-06"), Decimal("3.5"))
    ]
    assert "3.500000" in capsys.readouterr().out


def test_query_warehouse_runs_sql_on_star_schema(spark, tables, tmp_path):
    input_dir = tables(
        fact_gas_price=[("2026-03-02", 3, 1)], dim_region=[(1, "National")]
    )
    query = """
        SELECT region_name, day_name, gas_price
        FROM fact_gas_price JOIN dim_date USING (date) JOIN dim_region ON region_key = price_region
    """
    cli.main(
        [
            "query_warehouse",
            input_dir,
            "--sql",
            query,
            "--save-to",
            str(tmp_path / "answer.parquet"),
        ]
    )
    assert stored(tmp_path, "answer") == [("National", "Monday", 3)]
    assert spark.catalog.listTables() == []
