"""Tests for streaming jobs across batches, restarts and retries. All messages are synthetic."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ordersieve.operators import lookup
from ordersieve.queries import streams
from ordersieve.sources.inputs import read_input
from ordersieve.sources.topics import FolderTopic
from ordersieve.streaming import drills, events, mending, orders
from ordersieve.streaming.backfill import BackfillStream
from ordersieve.streaming.modes import MODES, run_stream_job
from ordersieve.streaming.runner import StreamJob, StreamSettings, TableStreamJob
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    fetch_sql_rows,
)
from tests.samples import (
    make_customers_df,
    list_data_files,
    make_feed_df,
    make_message,
    make_messages_df,
    order,
    get_executed_plan,
)

MODE_STATEMENTS = {
    "inspect": streams.CHECKED_MESSAGES_SQL,
    "append": streams.VALID_MESSAGES_SQL,
    "backfill": f"SELECT * EXCLUDE (run_no) FROM ({streams.BACKFILLED_MESSAGES_SQL})",
    "update": streams.MESSAGE_REPORT_SQL,
    "complete": streams.MESSAGE_REPORT_SQL,
    "approximate": streams.MESSAGE_REPORT_SQL.replace(
        "total_customers", "approx_customers"
    ),
    "hourly": streams.HOURLY_QUALITY_SQL,
    "dead-letters": streams.DEAD_LETTERS_SQL,
    "distinct": streams.DISTINCT_EVENTS_SQL,
    "customer-check": streams.MESSAGE_CUSTOMER_CHECK_SQL,
    "latest": streams.LATEST_MESSAGES_SQL,
    "current-report": streams.CURRENT_REPORT_SQL,
    "payment-wait": streams.PAYMENT_WAIT_SQL,
}


@pytest.fixture
def settings(folder) -> StreamSettings:
    return StreamSettings.under(folder, FolderTopic(f"{folder}/topic"))


@pytest.fixture
def deliver(spark, settings):
    return lambda *messages: settings.topic.append(
        make_messages_df(spark, *messages).coalesce(1)
    )


def delete_last_commit(job: StreamJob) -> None:
    """Simulate a crash between writing the last batch and committing it to the checkpoint."""
    last_commit = max(
        Path(job.checkpoint, "commits").glob("[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("mode", MODES)
def test_result_is_unaffected_by_batching_restarts_and_retries(
    spark, odd_tables, settings, mode, monkeypatch
):
    monkeypatch.setattr(TableStreamJob, "fold_after", 2)
    monkeypatch.setattr(TableStreamJob, "kept_batches", 0)
    messages_df = read_input(spark, odd_tables, "order_topic")
    customers_df = read_input(spark, odd_tables, "customer_feed")
    for bucket in range(3):
        settings.topic.append(
            messages_df.filter(F.pmod(F.hash("kafka_offset"), F.lit(3)) == bucket)
        )
        job = run_stream_job(spark, mode, settings, once=True, customers=customers_df)
        if bucket == 1:
            delete_last_commit(job)
    assert_matches_sql(
        job.result().drop("run_no", "is_replay"), odd_tables, MODE_STATEMENTS[mode]
    )


def test_update_emits_changed_provinces_and_complete_emits_all(
    spark, settings, deliver
):
    deliver(make_message(0, order(1)), make_message(1, order(2, province="South")))
    jobs = [MODES[mode](spark, settings) for mode in ("update", "complete")]
    for job in jobs:
        job.drain()
    invalid_order = order(4, province="South", amount="")
    deliver(
        make_message(2, order(3, status="cancelled")), make_message(3, invalid_order)
    )
    north = ("North", 2, 1, 200.0, 100.0, 1, 1)
    south = ("South", 1, 1, 100.0, 100.0, 1, 0)
    for job, expected in zip(jobs, ([north], [north, south])):
        assert_same_rows(job.drain().table().written_by(1), expected)


def test_current_report_drops_province_with_no_remaining_orders(
    spark, settings, deliver
):
    deliver(make_message(0, order(1, amount="0.1")))
    orders.CurrentReportStream(spark, settings).drain()
    updated_order = order(
        1, province="South", amount="0.2", updated_at="2024-03-02 00:00:00"
    )
    stale_order = order(1, province="West", updated_at="2024-01-01 00:00:00")
    deliver(make_message(1, updated_order), make_message(2, stale_order))
    report_df = orders.CurrentReportStream(spark, settings).drain().result()
    assert collect_rows(report_df) == [("South", 1, 1, 0.2, 0.2, 1, 0)]


@pytest.mark.parametrize(
    ("start", "backlog"),
    [
        ("earliest", [1, 4, 5]),
        ("latest", []),
        (datetime(2024, 3, 2), [4, 5]),
        ({0: 5}, [5]),
    ],
)
def test_start_position_applies_only_to_first_run(
    spark, settings, deliver, start, backlog
):
    day_by_offset = {1: 1, 4: 3, 5: 1}
    deliver(
        *(
            make_message(n, order(n), sent_at=datetime(2024, 3, day))
            for n, day in day_by_offset.items()
        )
    )
    events.InspectStream(spark, replace(settings, start=start)).drain()
    deliver(make_message(9, order(9)), make_message(0, order(10), partition=1))
    resumed_job = events.InspectStream(spark, replace(settings, start="latest"))
    consumed_df = resumed_job.drain().result().select("order_id")
    assert sorted(row.order_id for row in consumed_df.collect()) == [*backlog, 9, 10]


def test_malformed_payloads_are_dead_lettered_without_failing_stream(
    spark, settings, deliver
):
    deliver(
        make_message(0, b"\xff\xfe{"),
        make_message(1, "[" * 5_000),
        make_message(2, order(1)),
    )
    dead_letters_df = events.DeadLetterStream(spark, settings).drain().result()
    assert_same_rows(
        dead_letters_df.select("kafka_offset", "no_fields"), [(0, True), (1, True)]
    )


def test_missing_topic_file_is_skipped(spark, settings, deliver, monkeypatch):
    deliver(make_message(0, order(1)))
    [expired_file] = list_data_files(settings.topic.path)
    deliver(make_message(1, order(2)))

    def store_after_expiry(job, *batch_args):
        Path(expired_file).unlink()
        TableStreamJob.store(job, *batch_args)

    monkeypatch.setattr(events.InspectStream, "store", store_after_expiry)
    assert collect_rows(
        events.InspectStream(spark, settings).drain().result()[["order_id"]]
    ) == [(2,)]


def test_append_coalesces_small_partitions_and_splits_large_ones(spark, settings):
    messages = [
        make_message(n, order(n, province="large" if n % 99 else "small"))
        for n in range(8_000)
    ]
    settings.topic.append(make_messages_df(spark, *messages).repartition(8))
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 200)
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    output_path = events.AppendStream(session, settings).drain().output
    assert len(list_data_files(f"{output_path}/province=small")) == 1
    assert len(list_data_files(f"{output_path}/province=large")) > 2


def test_small_batch_does_not_shuffle_large_customer_table(
    spark, settings, monkeypatch
):
    monkeypatch.setattr(lookup, "IN_MEMORY_LIMIT_BYTES", 1_000)
    customers_df = make_customers_df(spark, *(f"C{n}" for n in range(500)))
    job = events.CustomerCheckStream(spark, settings, customers_df)
    enriched_df = job.with_customers(
        make_feed_df(spark, order(1), order(2, customer_id="X"))
    )
    assert (
        get_executed_plan(enriched_df).count("Join")
        == get_executed_plan(enriched_df).count("BroadcastHashJoin")
        == 2
    )
    assert_same_rows(
        enriched_df["order_id", "customer_name"], [(1, "Name of C1"), (2, None)]
    )


def test_backfill_inserts_only_missing_messages(spark, folder, settings, deliver):
    def run_backfill(checkpoint_name: str, start="earliest") -> int:
        run_settings = replace(
            settings, checkpoint_root=f"{folder}/{checkpoint_name}", start=start
        )
        return BackfillStream(spark, run_settings).drain().rows_added

    deliver(
        *(make_message(offset, order(1)) for offset in (1, 4, 5)),
        make_message(6, order("x")),
    )
    deliver(make_message(4, order(2), partition=1))
    assert [
        run_backfill("late", {0: 3, 1: -1}),
        run_backfill("full"),
        run_backfill("again"),
    ] == [2, 2, 0]
    stored_df = BackfillStream(spark, settings).result()[
        "kafka_partition", "kafka_offset", "run_no"
    ]
    assert_same_rows(stored_df, [(0, 1, 2), (0, 4, 1), (0, 5, 1), (1, 4, 2)])


def test_dead_letter_replay_stores_no_duplicates_after_post_publish_failure(
    spark, folder, settings, deliver, monkeypatch
):
    deliver(
        *(make_message(n, order(n, amount="x")) for n in range(4)),
        make_message(4, order(4)),
    )
    BackfillStream(spark, settings).drain()
    dead_letters_df = events.DeadLetterStream(spark, settings).drain().result()
    newer_timestamp = "2024-03-01 10:00:01"
    corrections_df = make_feed_df(
        spark,
        order(0, updated_at=newer_timestamp),
        order(1),
        order(2, province=" ", updated_at=newer_timestamp),
    )
    replay_settings = replace(settings, topic=FolderTopic(f"{folder}/replays"))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(mending.ReplayStream, "drain", None)
        mending.replay_dead_letters(dead_letters_df, corrections_df, replay_settings)

    outcomes_df = mending.replay_dead_letters(
        dead_letters_df, corrections_df, replay_settings
    )
    assert replay_settings.topic.read(spark).count() == 2
    assert_same_rows(
        outcomes_df["kafka_offset", "outcome", "stored_rows", "amount"],
        [
            (0, "REPLAYED", 1, 100.0),
            (1, "NO_CORRECTION", 0, None),
            (2, "STILL_INVALID", 0, None),
            (3, "NO_CORRECTION", 0, None),
        ],
    )
    stored_df = BackfillStream(spark, settings).result()
    assert_same_rows(stored_df["kafka_offset", "is_replay"], [(0, True), (4, False)])


def test_output_from_different_checkpoint_is_rejected(spark, folder, settings, deliver):
    deliver(make_message(0, order(1)))
    events.InspectStream(spark, settings).drain()
    with pytest.raises(FileExistsError):
        events.InspectStream(
            spark, replace(settings, checkpoint_root=f"{folder}/new")
        ).drain()


def test_job_leaves_session_config_unchanged(spark, settings, deliver):
    deliver(make_message(0, order(1)))
    original_conf = spark.conf.getAll
    orders.LatestOrderStream(spark, settings).drain()
    assert spark.conf.getAll == original_conf


def test_live_changelog_converges_to_full_report(spark, odd_tables, folder):
    messages_df = read_input(spark, odd_tables, "order_topic")
    changelog = sorted(
        collect_rows(
            drills.run_live_check(messages_df, folder, interval="100 milliseconds")
        )
    )
    assert len({batch_id for batch_id, *_ in changelog}) > 1
    latest_by_province = {row[1]: row[1:] for row in changelog}
    assert_same_rows(
        list(latest_by_province.values()),
        fetch_sql_rows(odd_tables, streams.MESSAGE_REPORT_SQL),
    )
