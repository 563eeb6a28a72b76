"""End-to-end CLI tests covering data generation and every job."""

from datetime import datetime
from pathlib import Path

import pytest

from ordersieve import cli
from ordersieve.jobs.incremental import CurrentOrders, MonthlyReport, Quarantine
from ordersieve.sources.csv_files import read_orders
from ordersieve.sources.parquet_tables import read_by_province, write_by_province
from tests.samples import ORDER_HEADER, write_lines


@pytest.fixture(scope="module")
def run(spark):
    def run_command(command: str) -> None:
        args = cli.build_parser().parse_args(command.split())
        args.run(spark, args)

    return run_command


@pytest.fixture(scope="module")
def data(run, tmp_path_factory) -> Path:
    output_dir = tmp_path_factory.mktemp("generated")
    run(f"generate --customer-count 40 --per-customer 3 --output {output_dir}")
    return output_dir


def test_streamed_row_count_is_consistent_with_quality_job(
    spark, run, data, folder, capsys
):
    run(
        f"quality --orders {data}/orders --new-orders {data}/orders --output {folder}/quality"
    )
    run(f"publish --orders {data}/orders --topic-folder {folder}/topic --rounds 2")
    path_args = f"--topic-folder {folder}/topic --checkpoint-root {folder}/c --output-root {folder}/o"
    run(f"stream --mode append --once {path_args}")
    run(f"compact --source {folder}/o/append --target {folder}/compact")
    valid_count = spark.read.parquet(f"{folder}/quality/valid_orders").count()
    assert read_by_province(spark, f"{folder}/compact").count() == 2 * valid_count > 0

    capsys.readouterr()
    run(f"stream --once --echo {path_args}")
    assert "error_reason" in capsys.readouterr().out


def test_incremental_tables_match_report_job(spark, run, data, folder, capsys):
    orders_arg = f"--orders {data}/orders"
    customers_arg = f"--customers {data}/customers"
    run(f"report {orders_arg} {customers_arg} --output {folder}/report")
    stdout = capsys.readouterr().out
    assert all(
        part in stdout for part in ("rejected rows", "order_level", "province_folders")
    )
    for flag in ("--rebuild", ""):
        run(f"upsert {orders_arg} --output {folder}/current {flag}")
        run(f"reload {orders_arg} {customers_arg} --output {folder}/checked {flag}")
        run(f"refresh {orders_arg} {customers_arg} --output {folder}/monthly {flag}")
    valid_count = spark.read.parquet(f"{folder}/report/valid_orders").count()
    monthly_df = MonthlyReport(spark, f"{folder}/monthly").read()
    assert CurrentOrders(spark, f"{folder}/current").read().count() == 120
    assert Quarantine(spark, f"{folder}/checked").accepted().count() == valid_count
    assert monthly_df.groupBy().sum("total_orders").first()[0] == valid_count


def test_replays_dead_letters_into_backfilled_table(spark, run, tmp_path):
    row_template = "1,C1,North,{},paid,2024-01-05,2024-01-0{} 10:00:00"
    invalid_csv = write_lines(
        tmp_path / "faulty.csv", ORDER_HEADER, row_template.format("x", 5)
    )
    corrected_csv = write_lines(
        tmp_path / "mended.csv", ORDER_HEADER, row_template.format("9", 6)
    )
    path_args = f"--checkpoint-root {tmp_path}/c --output-root {tmp_path}/o"
    run(f"publish --orders {invalid_csv} --topic-folder {tmp_path}/topic")
    run(
        f"stream --mode dead-letters --once --topic-folder {tmp_path}/topic {path_args}"
    )
    run(
        f"replay --orders {corrected_csv} --topic-folder {tmp_path}/replays {path_args}"
    )
    assert read_by_province(spark, f"{tmp_path}/o/messages").select(
        "amount"
    ).collect() == [(9.0,)]


def test_repair_restores_table_from_source_files(spark, run, data, folder):
    source_df = read_orders(spark, f"{data}/orders")
    write_by_province(source_df.limit(5), folder)
    run(f"repair --orders {data}/orders --table {folder}")
    assert read_by_province(spark, folder).count() == source_df.count()


def test_load_prints_manifest(run, data, folder, capsys):
    run(f"load --files {data}/orders --output {folder}")
    assert "CURRENT" in capsys.readouterr().out


def test_runs_query_by_name(spark, run, small_tables, folder):
    run(f"query null_profile --tables {small_tables} --output {folder}")
    assert spark.read.parquet(f"{folder}/null_profile").count() == 7


def test_start_position_parses_keywords_timestamps_and_offsets():
    assert cli.start_position("latest") == "latest"
    assert cli.start_position("2024-12-01T06:00") == datetime(2024, 12, 1, 6)
    assert cli.start_position('{"0": 5}') == {0: 5}
    assert cli.start_position('{"other": {"0": 1}, "orders": {"0": 5}}') == {0: 5}
    for invalid_position in ("yesterday", '{"other": {"0": 1}}'):
        with pytest.raises(ValueError):
            cli.start_position(invalid_position)
