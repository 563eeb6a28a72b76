"""End-to-end tests for the batch jobs, including reruns and interruptions. All data is synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ordersieve.errors import VerificationError
from ordersieve.jobs import compaction, incremental, outputs
from ordersieve.jobs.deliveries import (
    CheckedDeliveryTable,
    DeliveryTable,
    run_delivery_job,
)
from ordersieve.jobs.incremental import CurrentOrders, MonthlyReport, Quarantine
from ordersieve.jobs.inspection import inspect_outputs, run_inspection_job
from ordersieve.jobs.publish import run_publish_job
from ordersieve.jobs.quality import QUALITY_TABLES, run_quality_job
from ordersieve.jobs.repair import repair_copy
from ordersieve.jobs.report import run_report_job
from ordersieve.plans.reconcile import readback_report, schema_report
from ordersieve.schemas import CUSTOMER_COLUMNS, FILE_LINE_SCHEMA, MANUAL_ORDER_SCHEMA
from ordersieve.sources import parquet_tables
from ordersieve.sources.inputs import inline_rows
from ordersieve.sources.layered import LayeredTable
from ordersieve.sources.topics import FolderTopic
from tests.comparison import assert_same_rows, collect_rows
from tests.samples import (
    ORDER_HEADER,
    make_customers_df,
    list_data_files,
    make_feed_df,
    order,
    write_lines,
)

EARLIER = {"updated_at": "2024-02-01 00:00:00"}
LATER = {"updated_at": "2024-03-02 00:00:00"}
ORDER_LINES = (
    "1,C1,North,100,pending,2024-01-05,2024-01-05 10:00:00",
    "1,C1,North,500000, PaId ,2024-01-05,2024-01-06 10:00:00",
    "2,C2,North,200000,Cancelled,2024-02-29,soon",
    "3,C2,042,abc,paid,2024-01-05,2024-01-07 10:00:00",
    "3,C2,042,70,paid,2024-01-05,2024-01-05 10:00:00",
    "4,C9,,-5,paid,2024-13-40,",
    "5,,,30,paid,2024-01-05,",
)


@pytest.fixture
def orders_csv(tmp_path) -> str:
    return write_lines(tmp_path / "orders.csv", ORDER_HEADER, *ORDER_LINES)


@pytest.fixture
def customers_csv(tmp_path) -> str:
    lines = (
        "C1,Zoe,Business",
        "C1,Ann,Individual",
        'C2,"Bo, Ltd",Business',
        ",Nobody,",
    )
    return write_lines(tmp_path / "customers.csv", ",".join(CUSTOMER_COLUMNS), *lines)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def lossy_storage(monkeypatch) -> None:
    def write_with_missing_row(df, path):
        parquet_tables.write_by_province(df.filter("order_id <> 2"), path)

    monkeypatch.setattr(outputs, "write_by_province", write_with_missing_row)


def interrupt_before_table_write(table_name: str, action) -> None:
    """Run an action and interrupt it just before it writes to the given table."""
    original_add = LayeredTable.add

    def add_or_interrupt(table, *args):
        if table.path.endswith(table_name):
            raise InterruptedError
        return original_add(table, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(LayeredTable, "add", add_or_interrupt)
        action()


def test_quality_job_writes_all_rows_and_rerun_overwrites_only_its_outputs(
    spark, orders_csv, output
):
    unrelated_file = Path(write_lines(Path(output) / "notes.txt", "not the job's"))
    manual_orders_df = inline_rows(
        spark, [(9, "C1", "West", 1, "paid", None)], MANUAL_ORDER_SCHEMA
    )
    for _ in range(2):
        run = run_quality_job(spark, orders_csv, output, manual_orders_df)
        assert (run.rows_read, run.valid_rows, run.quarantined_rows) == (7, 4, 3)
        assert list(run.null_counts.values()) == [0, 1, 2, 1, 0, 0]
        totals = [("North", 3, 700100.0, 3, True), ("042", 1, 70.0, 1, True)]
        assert_same_rows(run.province_totals, totals)
    assert unrelated_file.exists()
    quarantine_df = spark.read.parquet(f"{output}/invalid_orders").select(
        "order_id", "error_reason"
    )
    assert dict(quarantine_df.collect()) == {
        3: "INVALID_AMOUNT",
        4: "INVALID_AMOUNT,INVALID_DATE,MISSING_PROVINCE",
        5: "MISSING_PROVINCE",
    }


def test_report_job_writes_all_its_tables(spark, orders_csv, customers_csv, output):
    for _ in range(2):
        run = run_report_job(spark, orders_csv, customers_csv, output)
    assert run.stage_counts == {
        "ORDERS_READ": 7,
        "CUSTOMERS_READ": 4,
        "BAD_AMOUNT_OR_DATE": 2,
        "REPEATED_IDS": 2,
        "LATEST": 5,
        "WITHOUT_CUSTOMER": 2,
        "ACCEPTED": 3,
        "REJECTED": 2,
        "UNMAPPED": 1,
    }
    [csv_file] = Path(output, "province_report_csv").glob("*.csv")
    report_lines = [",1,0,30.0,30.0,1,0", "North,2,2,700000.0,350000.0,1,1"]
    assert csv_file.read_text().splitlines() == [
        ",".join(run.report.columns),
        *report_lines,
    ]
    accepted_df = parquet_tables.read_by_province(
        spark, f"{output}/valid_orders_partitioned"
    )
    assert_same_rows(
        accepted_df.select("order_id", "customer_name", "order_level"),
        [(1, "Ann", "HIGH"), (2, "Bo, Ltd", "MEDIUM"), (5, None, "LOW")],
    )
    quarantine_df = spark.read.parquet(f"{output}/invalid_orders").select(
        "order_id", "error_reason"
    )
    assert dict(quarantine_df.collect()) == {
        3: "INVALID_AMOUNT",
        4: "INVALID_AMOUNT,INVALID_DATE,CUSTOMER_NOT_FOUND",
    }


@pytest.mark.usefixtures("lossy_storage")
def test_quality_and_report_jobs_detect_data_loss_on_write(
    spark, orders_csv, customers_csv, output
):
    with pytest.raises(VerificationError):
        run_quality_job(spark, orders_csv, output)
    with pytest.raises(VerificationError):
        run_report_job(spark, orders_csv, customers_csv, output)


def test_inspection_covers_all_quality_and_report_tables(
    spark, orders_csv, customers_csv, output
):
    inspection_df = run_inspection_job(
        spark, orders_csv, customers_csv, f"{output}/q", f"{output}/r"
    )
    assert_same_rows(
        inspection_df.drop("file_count", "schema_drift"),
        [
            ("QUALITY", "valid_orders", 4, 700170.0, 0, True),
            ("QUALITY", "valid_orders_partitioned", 4, 700170.0, 2, True),
            ("QUALITY", "invalid_orders", 3, 30.0, 0, True),
            ("REPORT", "valid_orders", 3, 700030.0, 0, True),
            ("REPORT", "valid_orders_partitioned", 3, 700030.0, 2, True),
            ("REPORT", "invalid_orders", 2, 0.0, 0, True),
            ("REPORT", "province_report", 2, 700030.0, 0, True),
            ("REPORT", "province_report_csv", 2, 700030.0, 0, True),
        ],
    )
    assert inspection_df.agg(F.sum("file_count")).first()[0] == 1 + sum(
        "province_totals" not in name for name in list_data_files(output)
    )


def test_schema_drift_in_output_tables_is_reported(
    spark, orders_csv, customers_csv, output, monkeypatch
):
    def write_with_schema_drift(df, path):
        drifted_df = df.withColumns(
            {"note": F.lit(1), "order_id": F.col("order_id").cast("int")}
        )
        parquet_tables.write_by_province(drifted_df, path)

    monkeypatch.setattr(outputs, "write_by_province", write_with_schema_drift)
    drift_message = "note is extra; order_id is int, not bigint"
    with pytest.raises(VerificationError, match=drift_message):
        run_report_job(spark, orders_csv, customers_csv, output)
    with pytest.raises(VerificationError, match=drift_message):
        run_quality_job(spark, orders_csv, output)
    mismatches_df = inspect_outputs(spark, output, QUALITY_TABLES).filter(
        "NOT schema_matches"
    )
    assert collect_rows(mismatches_df["table_name", "schema_drift"]) == [
        (outputs.PARTITIONED_TABLE, drift_message)
    ]
    stored_df = parquet_tables.read_by_province(
        spark, f"{output}/{outputs.PARTITIONED_TABLE}"
    )
    assert (
        schema_report({"table": stored_df}).filter("column_name = 'note'").count() == 1
    )


def test_repair_overwrites_only_mismatched_partitions(spark, output):
    unchanged_rows = [order(1), order(1)]
    long_province = "far too long " * 30
    source_df = make_feed_df(
        spark,
        *unchanged_rows,
        order(2, province=None),
        order(3, province=long_province),
    )
    target_rows = [
        *unchanged_rows,
        order(2, province=None, status="x"),
        order(4, province="a b/%"),
    ]
    parquet_tables.write_by_province(make_feed_df(spark, *target_rows), output)
    north_files = list_data_files(f"{output}/province=North")
    assert_same_rows(
        repair_copy(source_df, output),
        [
            ("North", "KEPT", 2, 2, 200.0, 0, 0),
            (None, "REPLACED", 1, 1, 100.0, 2, 0),
            (long_province, "ADDED", 0, 1, 100.0, 1, 0),
            ("a b/%", "REMOVED", 1, 0, 0.0, 1, 0),
        ],
    )
    files_after_repair = list_data_files(output)
    assert north_files and north_files.items() < files_after_repair.items()
    assert {row.action for row in repair_copy(source_df, output).collect()} == {"KEPT"}
    assert list_data_files(output) == files_after_repair


def test_readback_counts_changed_rows_even_when_totals_match(spark):
    def make_df(*rows):
        return inline_rows(spark, rows, "status string, amount double")

    stored_tables = {
        "same": make_df((None, 2.0), ("a", 1.0)),
        "changed": make_df(("A", 1.0), (None, 2.0)),
    }
    report_df = readback_report(
        make_df(("a", 1.0), (None, 2.0)), stored_tables | {"lost": make_df()}
    )
    assert collect_rows(report_df) == [
        ("same", 2, 2, 3.0, 3.0, 0, True),
        ("changed", 2, 2, 3.0, 3.0, 2, False),
        ("lost", 2, 0, 3.0, 0.0, 2, False),
    ]


def test_publisher_maps_fields_by_header_and_sends_raw_strings(spark, tmp_path):
    source_path = write_lines(
        tmp_path / "orders.csv", "amount,order_id", " abc ,007", "5,"
    )
    topic = FolderTopic(str(tmp_path / "topic"))
    assert run_publish_job(spark, source_path, topic, rounds=2) == 4
    messages = [
        (row.msg_key, json.loads(row.msg_value)) for row in topic.read(spark).collect()
    ]
    fields = [
        (key, value["order_id"], value["amount"], value["status"])
        for key, value in messages
    ]
    assert_same_rows(fields, [(b"007", "007", " abc ", ""), (b"", "", "5", "")] * 2)
    timestamps = {
        datetime.fromisoformat(value["event_sent_at"]) for _, value in messages
    }
    assert len(timestamps) == 4 and {ts.utcoffset() for ts in timestamps} == {
        timedelta(0)
    }
    assert timedelta(0) < datetime.now(UTC) - min(timestamps) < timedelta(minutes=10)


def test_publisher_rejects_missing_or_empty_source(spark, tmp_path, orders_csv):
    topic = FolderTopic(str(tmp_path / "topic"))
    with pytest.raises(FileNotFoundError):
        run_publish_job(spark, str(tmp_path / "missing.csv"), topic)
    for lines in ((), (ORDER_HEADER,)):
        with pytest.raises(ValueError, match="no order rows"):
            run_publish_job(spark, write_lines(tmp_path / "empty.csv", *lines), topic)
    with pytest.raises(ValueError, match="at least 1"):
        run_publish_job(spark, orders_csv, topic, rounds=0)
    assert not Path(topic.path).exists()


def test_delivery_job_loads_each_file_once(spark, tmp_path, output):
    inbox = tmp_path / "inbox"
    write_lines(inbox / "a.csv", ORDER_HEADER, *ORDER_LINES)
    interrupt_before_table_write(
        "loaded_files", lambda: run_delivery_job(spark, str(inbox), output)
    )
    run_delivery_job(spark, str(inbox), output)
    write_lines(inbox / "b.csv", ORDER_HEADER, ORDER_LINES[0], "", "1,C1")
    assert_same_rows(
        run_delivery_job(spark, str(inbox), output).drop("file_name"),
        [("CURRENT", 7, 1, 1, 2, 4, 700170.0), ("CURRENT", 2, 1, 1, 0, 1, 100.0)],
    )
    manifest_df = spark.read.parquet(f"{output}/manifest")
    assert_same_rows(
        manifest_df["data_lines", "blank_lines", "ragged_lines"], [(7, 0, 0), (2, 1, 1)]
    )
    table = CheckedDeliveryTable(spark, output)
    assert_same_rows(
        table.read("malformed_lines").drop("file_name"),
        [(5, ORDER_LINES[3], "BAD_AMOUNT"), (4, "1,C1", "TOO_FEW_CELLS")],
    )
    assert_same_rows(
        table.read("invalid_orders")["line_no", "error_reason"],
        [(7, "INVALID_AMOUNT,INVALID_DATE,MISSING_PROVINCE"), (8, "MISSING_PROVINCE")],
    )


def test_rejected_file_loads_once_after_correction(spark, tmp_path, output):
    def deliver_file(header: str) -> list[tuple]:
        path = write_lines(tmp_path / "inbox/a.csv", header, ORDER_LINES[0])
        summary_df = run_delivery_job(spark, path, output)
        return collect_rows(summary_df["layout", "times_loaded", "stored_rows"])

    assert deliver_file(ORDER_HEADER.replace("amount", "Amount")) == [("UNKNOWN", 0, 0)]
    assert (
        deliver_file(ORDER_HEADER) == deliver_file(ORDER_HEADER) == [("CURRENT", 1, 1)]
    )


def test_interrupted_load_is_not_visible_and_can_be_retried(spark, output):
    lines_df = inline_rows(
        spark, [("a", 1, ORDER_HEADER), ("a", 2, ORDER_LINES[0])], FILE_LINE_SCHEMA
    )
    interrupt_before_table_write(
        "loaded_files", lambda: DeliveryTable(spark, output).load(lines_df)
    )
    table = DeliveryTable(spark, output)
    assert table.orders().count() == 0
    assert [table.load(lines_df), table.load(lines_df)] == [True, False]
    assert table.orders().count() == 1


def test_merging_a_delivery_is_idempotent(spark, output):
    CurrentOrders(spark, output).build(
        make_feed_df(spark, order(1), order(2), order(3), order(None))
    )
    delivery_df = make_feed_df(
        spark,
        order(None, amount="7", **LATER),
        order(2, amount="8", **EARLIER),
        order(3),
        order(4),
    )
    for outcomes in (("UPDATED", "INSERTED"), ("IGNORED", "IGNORED")):
        merged_df = CurrentOrders(spark, output).merge(delivery_df)[
            "order_id", "amount", "outcome"
        ]
        unchanged_rows = [
            (1, "100", "UNTOUCHED"),
            (2, "100", "IGNORED"),
            (3, "100", "IGNORED"),
        ]
        assert_same_rows(
            merged_df,
            [*unchanged_rows, (None, "7", outcomes[0]), (4, "100", outcomes[1])],
        )


def test_merge_and_compaction_do_not_read_unaffected_key_ranges(
    spark, output, monkeypatch
):
    monkeypatch.setattr(incremental, "_FOLD_AFTER", 1)
    CurrentOrders(spark, output).build(make_feed_df(spark, order(1), order(2**40)))
    [unaffected_file] = map(
        Path, list_data_files(f"{output}/whole/layer=0/key_range={2**40}")
    )
    original_bytes = unaffected_file.read_bytes()
    unaffected_file.write_text("made-up damage: reading this file would fail")
    for amount in ("7", "8"):
        CurrentOrders(spark, output).merge(
            make_feed_df(spark, order(1, amount=amount, **LATER))
        )
    unaffected_file.write_bytes(original_bytes)
    merged_df = CurrentOrders(spark, output).read()
    assert_same_rows(merged_df["order_id", "amount"], [(1, "8"), (2**40, "100")])
    assert list_data_files(f"{output}/folded")


def test_reload_releases_quarantined_order_once_after_interruption(spark, output):
    customers_df = make_customers_df(spark, "C1")
    feed_df = make_feed_df(spark, order(1), *(order(n, amount="x") for n in (2, 3, 4)))
    corrections_df = make_feed_df(spark, order(2, **LATER), order(3, **EARLIER))
    Quarantine(spark, output).build(feed_df, customers_df)

    def reload() -> dict[int, str]:
        outcomes_df = Quarantine(spark, output).reload(corrections_df, customers_df)
        return dict(outcomes_df.select("order_id", "outcome").collect())

    interrupt_before_table_write("quarantine", reload)
    assert reload() == {2: "REPAIRED", 3: "STILL_INVALID", 4: "NOT_RESENT"}
    assert reload() == {3: "STILL_INVALID", 4: "NOT_RESENT"}
    accepted_df = Quarantine(spark, output).accepted().select("order_id", "amount")
    assert_same_rows(accepted_df, [(1, 100.0), (2, 100.0)])


def test_refresh_rewrites_only_affected_months_and_is_safe_to_retry(spark, output):
    customers_df = make_customers_df(spark, "C1")
    feed_df = make_feed_df(
        spark, *(order(month, order_date=f"2024-0{month}-01") for month in (1, 2, 3))
    )
    moved_to_march_df = make_feed_df(spark, order(2, **LATER))
    MonthlyReport(spark, output).build(feed_df, customers_df)
    january_files = list_data_files(f"{output}/report/order_month=2024-01")

    def refresh() -> list[tuple]:
        report_df = MonthlyReport(spark, output).refresh(
            moved_to_march_df, customers_df
        )
        return sorted(
            collect_rows(
                report_df.select("order_month", "total_orders", "total_customers")
            )
        )

    interrupt_before_table_write("orders", refresh)
    assert refresh() == refresh() == [("2024-01", 1, 1), ("2024-03", 2, 1)]
    assert (
        january_files
        and list_data_files(f"{output}/report/order_month=2024-01") == january_files
    )


@pytest.fixture
def scattered(spark, tmp_path) -> str:
    province = F.when(F.col("id") % 50 == 0, "small").when(
        F.col("id") % 50 > 1, "large"
    )
    df = spark.range(0, 20_000, numPartitions=8).select(
        F.xxhash64("id").alias("n"), province.alias("province")
    )
    parquet_tables.write_folders(df, str(tmp_path / "scattered"))
    return str(tmp_path / "scattered")


def test_compaction_uses_target_file_size_and_preserves_source(
    spark, scattered, output
):
    source_files = list_data_files(scattered)
    file_counts = compaction.compact(spark, scattered, output, file_bytes=60_000)
    assert_same_rows(file_counts, [(None, 8, 1), ("small", 8, 1), ("large", 8, 3)])
    assert (
        len(list_data_files(output)) == 5 and list_data_files(scattered) == source_files
    )
    source_df, target_df = (
        parquet_tables.read_by_province(spark, path) for path in (scattered, output)
    )
    assert_same_rows(target_df, collect_rows(source_df))
    with pytest.raises(FileExistsError):
        compaction.compact(spark, scattered, output)


def test_compaction_merges_small_files_into_one_when_rows_fit(spark, folder, output):
    df = spark.range(0, 600, numPartitions=60).selectExpr(
        "id AS n", "'North' AS province"
    )
    parquet_tables.write_folders(df, f"{folder}/tiny")
    file_counts = compaction.compact(spark, f"{folder}/tiny", output, file_bytes=4_000)
    assert collect_rows(file_counts) == [("North", 60, 1)]


def test_compaction_publishes_nothing_when_verification_fails(
    spark, scattered, output, monkeypatch
):
    def write_corrupted_values(df, path):
        parquet_tables.write_folders(df.withColumn("n", F.abs("n")), path)

    monkeypatch.setattr(compaction, "write_folders", write_corrupted_values)
    with pytest.raises(VerificationError):
        compaction.compact(spark, scattered, output)
    assert not Path(output).exists()
