"""Round-trip tests for readers and writers. Edge-case values and files are synthetic."""

import json
from datetime import UTC, datetime
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest

from ordersieve.schemas import LEGACY_ORDER_COLUMNS, MESSAGE_SCHEMA, ORDER_COLUMNS
from ordersieve.session import defaults
from ordersieve.sources import csv_files, files, parquet_tables, scratch
from ordersieve.sources.inputs import inline_rows
from ordersieve.sources.layered import LayeredTable, id_range_start
from ordersieve.sources.topics import FolderTopic, KafkaTopic, from_kafka_records
from tests.awkward_tables import EDGE_CASE_PROVINCES
from tests.comparison import assert_same_rows, collect_rows
from tests.samples import (
    ORDER_HEADER,
    list_data_files,
    make_feed_df,
    get_executed_plan,
    write_lines,
)

KEY_VALUE_SCHEMA = "key int, value string"
PROVINCE_SCHEMA = "n int, province string"


def test_csv_round_trip_is_lossless_except_for_empty_strings(spark, folder):
    rng = Random(8)
    tokens = (*"a ,#'\\\t\n\r\0\u00e9\ufeff", '"', "\r\n")

    def make_random_field() -> str | None:
        return "".join(rng.choices(tokens, k=rng.randrange(4))) or None

    rows = [
        (rng.choice((None, -(2**63), 7)), *(make_random_field() for _ in range(6)))
        for _ in range(2_000)
    ]
    rows += [(None,) * 7, (1, "x" * 100_000, "null", "NaN", '""', "\\N", None)]
    csv_files.write_csv(make_feed_df(spark, *rows, (2, *[""] * 6)), folder)
    result_df = csv_files.read_orders(spark, folder, multi_line=True)
    assert_same_rows(result_df, [*rows, (2, *[None] * 6)])


def test_read_orders_maps_columns_by_position_and_keeps_malformed_rows(spark, tmp_path):
    path = write_lines(
        tmp_path / "o.csv", "any,names", "x,C1", "", " 7 ,C2, North ,5,a,b,c,extra"
    )
    legacy_df = csv_files.read_orders(spark, path, LEGACY_ORDER_COLUMNS)
    assert collect_rows(legacy_df) == [
        (None, "C1", *[None] * 4),
        (7, "C2", " North ", "5", "a", "b"),
    ]


def test_read_csv_by_name_maps_columns_by_per_file_header(spark, tmp_path):
    write_lines(tmp_path / "a.csv", "\ufeffamount,order_id\r", "5,1\r")
    write_lines(
        tmp_path / "b c.csv", "", 'note,"order_id",status,order_id', "x,0,paid,2", "y"
    )
    result_df = csv_files.read_csv_by_name(
        spark, str(tmp_path), ("order_id", "amount", "status")
    )
    assert_same_rows(
        result_df, [("1", "5", None), ("2", None, "paid"), (None, None, None)]
    )


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    lines_by_file = {
        "long.csv": [f"line {n}\r" if n % 7 else "" for n in range(500)],
        "short.csv": ["a"],
    }
    for name, lines in lines_by_file.items():
        write_lines(tmp_path / name, *lines)
    with defaults(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        actual = collect_rows(csv_files.read_lines(spark, str(tmp_path)))
    expected = [
        (name, *line)
        for name, lines in lines_by_file.items()
        for line in enumerate(lines, 1)
    ]
    assert_same_rows([(Path(name).name, *line) for name, *line in actual], expected)


def test_report_csv_is_one_sorted_file(spark, tmp_path):
    report_df = inline_rows(
        spark, [(1, "b"), (2, None), (3, "a")], PROVINCE_SCHEMA
    ).repartition(3)
    csv_files.write_report_csv(report_df, str(tmp_path), sort_by="province")
    [file] = tmp_path.glob("*.csv")
    assert file.read_text().splitlines() == ["n,province", "2,", "3,a", "1,b"]


def test_append_casts_to_table_schema_and_preserves_existing_files(spark, folder):
    parquet_tables.write_table(
        inline_rows(spark, [(1, 0.5)], "id bigint, amount double"), folder
    )
    existing_files = list_data_files(folder)
    mismatched_types_df = inline_rows(spark, [(7, 2)], "amount bigint, id int")
    stored_df = parquet_tables.append_rows(mismatched_types_df, folder)
    assert_same_rows(stored_df, [(1, 0.5), (2, 7.0)])
    assert existing_files.items() < list_data_files(folder).items()
    assert (
        spark.read.option("mergeSchema", True).parquet(folder).dtypes
        == stored_df.dtypes
    )


@pytest.mark.parametrize("columns", ["id int", "id int, amount int, note int"])
def test_append_rejects_missing_and_extra_columns(spark, folder, columns):
    parquet_tables.write_table(inline_rows(spark, [], "id int, amount int"), folder)
    with pytest.raises(ValueError, match="don't fit"):
        parquet_tables.append_rows(inline_rows(spark, [], columns), folder)


def test_edge_case_partition_values_round_trip(spark, folder):
    rows = list(enumerate((None, "a\0b", "x._COPYING_", *EDGE_CASE_PROVINCES)))
    parquet_tables.write_by_province(inline_rows(spark, rows, PROVINCE_SCHEMA), folder)
    assert_same_rows(parquet_tables.read_by_province(spark, folder), rows)
    for row in rows[:5] + rows[-2:]:
        assert collect_rows(
            parquet_tables.read_province_partition(spark, folder, row[1])
        ) == [row]


def test_plain_reader_sees_declared_columns_and_partition_values_within_length_limit(
    spark, folder
):
    within_limit = ["x" * 81, "y" * 246, "/" * 82, "\u00e9" * 123]
    over_limit = ["y" * 247, "/" * 83]
    rows = list(enumerate(within_limit + over_limit))
    parquet_tables.write_by_province(inline_rows(spark, rows, PROVINCE_SCHEMA), folder)
    raw_df = spark.read.parquet(folder)
    assert raw_df.columns == ["n", "province"]
    assert_same_rows(
        raw_df.filter("province NOT LIKE 'sha256-%'"), rows[: len(within_limit)]
    )
    assert_same_rows(parquet_tables.read_by_province(spark, folder), rows)


def test_read_province_partition_skips_other_partitions(spark, tmp_path):
    df = inline_rows(spark, [(1, "042"), (2, "42")], PROVINCE_SCHEMA)
    parquet_tables.write_by_province(df, str(tmp_path))
    for file in list_data_files(tmp_path / "province=42"):
        Path(file).write_text("made-up damage: reading this file would fail")
    partition_df = parquet_tables.read_province_partition(
        spark, str(tmp_path), "042", df.schema
    )
    assert collect_rows(partition_df) == [(1, "042")]


def test_overwrite_drops_existing_partitions_even_in_dynamic_mode(spark, folder):
    with defaults(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        for rows in ([(1, "North")], [(2, "South")], []):
            parquet_tables.write_by_province(
                inline_rows(spark, rows, PROVINCE_SCHEMA), folder
            )
            assert collect_rows(parquet_tables.read_by_province(spark, folder)) == rows


def test_write_by_province_coalesces_small_partitions_and_splits_large_ones(
    spark, folder
):
    def write_and_count_files(row_count: int) -> int:
        ids_df = spark.range(0, row_count, numPartitions=8)
        with defaults(
            spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "500k"}
        ):
            df = ids_df.selectExpr(
                "xxhash64(id) AS n", "string(sign(id + 1)) AS province"
            )
            parquet_tables.write_by_province(df, folder)
        return len(list_data_files(folder))

    assert write_and_count_files(2_000) == 1
    assert write_and_count_files(200_000) > 2


def test_layered_table_merges_changes_into_latest_snapshot(spark, folder):
    table = LayeredTable(spark, folder, KEY_VALUE_SCHEMA, ["key"])
    assert collect_rows(table.read()) == []
    table.replace(
        inline_rows(spark, [(1, "a"), (2, "a"), (None, "a")], KEY_VALUE_SCHEMA)
    )
    table.add(inline_rows(spark, [(2, "b"), (3, "b")], KEY_VALUE_SCHEMA))
    table.add(inline_rows(spark, [(3, "c"), (None, "c")], KEY_VALUE_SCHEMA))
    expected = [(1, "a"), (2, "b"), (3, "c"), (None, "c")]
    assert_same_rows(table.read(), expected)
    keys_df = inline_rows(spark, [(None,), (2,), (2,), (9,)], "key int")
    assert_same_rows(table.read_keys(keys_df), [(2, "b"), (None, "c")])
    assert_same_rows(table.read_keys(keys_df, as_of=0), [(2, "a"), (None, "a")])
    table.fold(after=3)
    assert "Join" in get_executed_plan(table.read())

    table.fold(after=2)
    reopened = LayeredTable(spark, folder, KEY_VALUE_SCHEMA, ["key"])
    assert "Join" not in get_executed_plan(reopened.read())
    assert_same_rows(reopened.read(), expected)
    assert_same_rows(
        reopened.read(as_of=1), [(1, "a"), (2, "b"), (3, "b"), (None, "a")]
    )


def test_layered_table_ignores_then_overwrites_uncommitted_layer(spark, tmp_path):
    table = LayeredTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    table.add(inline_rows(spark, [(1, "kept")], KEY_VALUE_SCHEMA))
    table.add(inline_rows(spark, [(2, "unfinished")], KEY_VALUE_SCHEMA))
    (tmp_path / "changes/layer=1/_SUCCESS").unlink()
    reopened = LayeredTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert collect_rows(reopened.read()) == [(1, "kept")]
    reopened.add(inline_rows(spark, [(3, "redone")], KEY_VALUE_SCHEMA))
    assert_same_rows(reopened.read(), [(1, "kept"), (3, "redone")])


def test_compaction_and_expiry_limit_layer_count_without_data_loss(spark, tmp_path):
    rng, expected = Random(3), {}
    schema = "key bigint, value int"

    def open_table() -> LayeredTable:
        return LayeredTable(
            spark, str(tmp_path), schema, ["key"], id_range_start("key")
        )

    open_table().add(inline_rows(spark, [(5, -1)], schema))
    table, expected[5] = open_table(), -1
    for step in range(24):
        upserts = dict.fromkeys(
            rng.sample([None, -(2**63), -1, 5, 6, 2**20, 2**63 - 1], 2), step
        )
        expected |= upserts
        table.add(inline_rows(spark, list(upserts.items()), schema))
        table.fold(after=3)
        table.expire(keep=2)
        assert len(list(tmp_path.glob("*/layer=*"))) <= 10
    assert_same_rows(open_table().read(), list(expected.items()))
    assert any("changes/layer=0/" in path for path in open_table().superseded())


def test_scratch_tables_are_stored_in_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file
        for file in scratch.materialize(spark.range(3)).inputFiles()
    )
    with scratch.temporary_folder(spark, "trial") as temp_dir:
        assert temp_dir.startswith(checkpoint_dir) and files.exists(spark, temp_dir)
    assert not files.exists(spark, temp_dir)


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        scoped_files = scratch.materialize(spark.range(3)).inputFiles()
    assert not any(files.exists(spark, file) for file in scoped_files)
    assert unscoped_df.count() == scratch.materialize(spark.range(3)).count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(
            SimpleNamespace(sparkContext=context, conf={}), "trial"
        )


def test_atomic_write_does_not_overwrite_existing_path(spark, folder):
    files.write_text_atomic(spark, f"{folder}/note", "first")
    with pytest.raises(FileExistsError):
        files.write_text_atomic(spark, f"{folder}/note", "second")
    assert files.read_text(spark, f"{folder}/note") == "first"


def test_folder_topic_assigns_contiguous_offsets_and_preserves_order_per_partition(
    spark, folder
):
    topic = FolderTopic(f"{folder}/topic")
    messages_df = spark.range(0, 300, numPartitions=5).selectExpr(
        "binary(string(id % 20)) AS msg_key", "binary(string(id)) AS msg_value"
    )
    assert topic.send(messages_df, rounds=2) == 600
    assert topic.send(messages_df) == 300
    stored_rows = topic.read(spark).orderBy("kafka_offset").collect()
    assert len({(row.msg_key, row.kafka_partition) for row in stored_rows}) == 20
    for partition in range(3):
        partition_rows = [
            row for row in stored_rows if row.kafka_partition == partition
        ]
        values = [int(row.msg_value) for row in partition_rows]
        assert [row.kafka_offset for row in partition_rows] == list(
            range(len(partition_rows))
        )
        assert values and values == sorted(set(values)) * 3


def test_kafka_options_tolerate_data_loss_and_require_all_acks():
    topic = KafkaTopic("broker.invalid:9092", messages_per_batch=10)
    options = topic.consumer_options("latest")
    assert (options["startingOffsets"], options["failOnDataLoss"]) == (
        "latest",
        "false",
    )
    assert options["maxOffsetsPerTrigger"] == "10"
    assert (
        topic.consumer_options(datetime(1970, 1, 2))["startingTimestamp"] == "86400000"
    )
    assert json.loads(topic.consumer_options({0: 5})["startingOffsets"]) == {
        "orders": {"0": 5}
    }
    assert topic.producer_options()["kafka.acks"] == "all"


def test_kafka_records_convert_to_message_schema_with_utc_timestamps(strained_spark):
    schema = (
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int"
    )
    record = (b"k", b"v", "orders", 1, 2, datetime(2024, 10, 6, 2, 15, tzinfo=UTC), 0)
    messages_df = from_kafka_records(inline_rows(strained_spark, [record], schema))
    assert messages_df.schema == MESSAGE_SCHEMA
    assert collect_rows(messages_df) == [(*record[:5], datetime(2024, 10, 6, 2, 15), 0)]


def test_csv_export_header_matches_order_columns(spark, tmp_path):
    csv_files.write_csv(make_feed_df(spark, (1, *ORDER_COLUMNS[1:])), str(tmp_path))
    assert {file.read_text().splitlines()[0] for file in tmp_path.glob("*.csv")} == {
        ORDER_HEADER
    }
