"""Order data quality and reporting on Spark. Each command runs one job."""

import argparse
import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ordersieve.functions.cells import number
from ordersieve.jobs.compaction import TARGET_FILE_BYTES, compact
from ordersieve.jobs.deliveries import run_delivery_job
from ordersieve.jobs.generate import run_generate_job
from ordersieve.jobs.incremental import CurrentOrders, MonthlyReport, Quarantine
from ordersieve.jobs.inspection import inspect_outputs
from ordersieve.jobs.publish import run_publish_job
from ordersieve.jobs.quality import QUALITY_TABLES, run_quality_job
from ordersieve.jobs.repair import repair_copy
from ordersieve.jobs.report import REPORT_TABLES, run_report_job
from ordersieve.queries.catalog import QUERIES
from ordersieve.schemas import LEGACY_ORDER_COLUMNS, ORDER_COLUMNS
from ordersieve.session import build_session
from ordersieve.sources.csv_files import read_customers, read_orders
from ordersieve.sources.parquet_tables import read_by_province, write_table
from ordersieve.sources.scratch import scratch_scope
from ordersieve.sources.topics import FolderTopic, KafkaTopic, Topic, start_position
from ordersieve.streaming.events import DeadLetterStream
from ordersieve.streaming.mending import replay_dead_letters
from ordersieve.streaming.modes import MODES, run_stream_job
from ordersieve.streaming.runner import StreamSettings

_MAX_DISPLAY_ROWS = 50


def _show(rows: DataFrame) -> None:
    rows.show(_MAX_DISPLAY_ROWS, truncate=False)


def _show_with_title(title: str, rows: DataFrame) -> None:
    print(f"{title}:")
    _show(rows)


def _create_topic_client(args: Namespace, batch_size: int | None = None) -> Topic:
    if args.topic_folder:
        files_per_batch = batch_size or FolderTopic.files_per_batch
        return FolderTopic(
            args.topic_folder, args.topic, files_per_batch=files_per_batch
        )
    return KafkaTopic(
        args.bootstrap, args.topic, batch_size or KafkaTopic.messages_per_batch
    )


def _generate(spark: SparkSession, args: Namespace) -> None:
    """Generate synthetic customers and dirty orders as CSV files for testing the other jobs."""
    run_generate_job(
        spark, args.output, args.customer_count, args.per_customer, args.seed
    )


def _quality(spark: SparkSession, args: Namespace) -> None:
    """Validate order files, write valid and quarantined rows, and verify the output tables."""
    new_orders_df = None
    if args.new_orders:
        raw_df = read_orders(
            spark, args.new_orders, LEGACY_ORDER_COLUMNS, args.multi_line
        )
        new_orders_df = raw_df.withColumn("amount", number("amount"))
    result = run_quality_job(
        spark, args.orders, args.output, new_orders_df, args.multi_line
    )
    inspect_outputs(spark, args.output, QUALITY_TABLES, _show_with_title)
    _show_with_title("province totals", result.province_totals.orderBy("province"))


def _report(spark: SparkSession, args: Namespace) -> None:
    """Validate and enrich the latest version of each order, and report by province."""
    result = run_report_job(
        spark, args.orders, args.customers, args.output, args.multi_line
    )
    inspect_outputs(spark, args.output, REPORT_TABLES, _show_with_title)
    _show_with_title("province report", result.report.orderBy("province"))


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load each new file exactly once, rejecting invalid files and quarantining bad lines."""
    _show(run_delivery_job(spark, args.files, args.output).orderBy("file_name"))


def _read_orders_and_customers(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    orders_df = read_orders(spark, args.orders, multi_line=args.multi_line)
    return orders_df, read_customers(spark, args.customers, args.multi_line)


def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert a delivery into the table that holds the latest record for each order."""
    table = CurrentOrders(spark, args.output)
    orders_df = read_orders(spark, args.orders, multi_line=args.multi_line)
    if args.rebuild:
        table.build(orders_df)
    else:
        _show(table.merge(orders_df).groupBy("outcome").count())


def _reload(spark: SparkSession, args: Namespace) -> None:
    """Revalidate quarantined orders against a delivery, and release those that now pass."""
    quarantine = Quarantine(spark, args.output)
    orders_df, customers_df = _read_orders_and_customers(spark, args)
    if args.rebuild:
        quarantine.build(orders_df, customers_df)
    else:
        _show(quarantine.reload(orders_df, customers_df).groupBy("outcome").count())


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Refresh the monthly report, overwriting only the months affected by a delivery."""
    report = MonthlyReport(spark, args.output)
    orders_df, customers_df = _read_orders_and_customers(spark, args)
    if args.rebuild:
        report.build(orders_df, customers_df)
    else:
        _show(report.refresh(orders_df, customers_df).filter("order_change <> 0"))


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files of a table partitioned by province, writing to a new location."""
    _show(compact(spark, args.source, args.target, args.file_bytes).orderBy("province"))


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the province partitions of a stored copy that differ from the order files."""
    stored_columns = read_by_province(spark, args.table).columns
    columns = ORDER_COLUMNS if "updated_at" in stored_columns else LEGACY_ORDER_COLUMNS
    source_df = read_orders(spark, args.orders, columns, args.multi_line)
    _show(
        repair_copy(source_df, args.table)
        .filter("action <> 'KEPT'")
        .orderBy("province")
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish every row of the order files to a topic as a keyed JSON message."""
    run_publish_job(
        spark, args.orders, _create_topic_client(args), args.rounds, args.multi_line
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Consume order messages from a topic in the selected mode, resuming from its checkpoint."""
    topic = _create_topic_client(args, args.batch_size)
    start = start_position(args.start, args.topic)
    settings = StreamSettings(
        topic, args.checkpoint_root, args.output_root, start, args.interval, args.echo
    )
    customers_df = read_customers(spark, args.customers) if args.customers else None
    run_stream_job(spark, args.mode, settings, args.once, customers_df)


def _replay(spark: SparkSession, args: Namespace) -> None:
    """Apply order corrections to dead-letter messages and replay them through a dedicated topic."""
    settings = StreamSettings(
        _create_topic_client(args), args.checkpoint_root, args.output_root
    )
    corrections_df = read_orders(spark, args.orders, multi_line=args.multi_line)
    outcomes_df = replay_dead_letters(
        DeadLetterStream(spark, settings).result(), corrections_df, settings
    )
    _show(outcomes_df.groupBy("outcome").count())


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a directory of Parquet input tables."""
    result_df = QUERIES[args.name](spark, args.tables)
    _show(
        write_table(result_df, f"{args.output}/{args.name}")
        if args.output
        else result_df
    )


def _add_order_file_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--orders", required=True, help="order CSV file, folder or pattern"
    )
    parser.add_argument(
        "--multi-line", action="store_true", help="cells may hold line breaks"
    )


def _add_topic_args(parser: ArgumentParser) -> None:
    backend_group = parser.add_mutually_exclusive_group(required=True)
    backend_group.add_argument("--bootstrap", help="Kafka servers, as host:port")
    backend_group.add_argument(
        "--topic-folder", help="shared folder that stands in for a broker"
    )
    parser.add_argument("--topic", default="orders")


def _format_help_summaries(entries: dict[str, object]) -> str:
    first_lines = {
        name: inspect.getdoc(entry).splitlines()[0] for name, entry in entries.items()
    }
    return "\n".join(f"  {name:28}{line}" for name, line in first_lines.items())


def build_parser() -> ArgumentParser:
    """Build the CLI parser. Parsed arguments expose the subcommand's handler as `run`."""
    parser = ArgumentParser(prog="ordersieve", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default whatever spark-submit sets"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, epilog: str | None = None
    ) -> ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, epilog=epilog
        )
        sub.formatter_class = argparse.RawDescriptionHelpFormatter
        sub.set_defaults(run=handler)
        return sub

    generate = add_command("generate", _generate)
    generate.add_argument("--customer-count", type=int, default=100)
    generate.add_argument(
        "--per-customer", type=int, default=1, help="orders per customer"
    )
    generate.add_argument("--seed", type=int, default=0)

    quality = add_command("quality", _quality)
    _add_order_file_args(quality)
    quality.add_argument(
        "--new-orders", help="CSV rows with which to try appending, on a copy"
    )

    report = add_command("report", _report)
    upsert = add_command("upsert", _upsert)
    reload = add_command("reload", _reload)
    refresh = add_command("refresh", _refresh)
    for sub in (report, upsert, reload, refresh):
        _add_order_file_args(sub)
    for sub in (report, reload, refresh):
        sub.add_argument(
            "--customers", required=True, help="customer CSV file, folder or pattern"
        )
    for sub in (upsert, reload, refresh):
        sub.add_argument(
            "--rebuild", action="store_true", help="start afresh from a whole feed"
        )

    load = add_command("load", _load)
    load.add_argument(
        "--files", required=True, help="folder or pattern of delivered CSV files"
    )

    for sub in (generate, quality, report, upsert, reload, refresh, load):
        sub.add_argument("--output", required=True, help="folder for the job's tables")

    compaction = add_command("compact", _compact)
    compaction.add_argument("--source", required=True)
    compaction.add_argument("--target", required=True, help="must not exist yet")
    compaction.add_argument(
        "--file-bytes", type=int, default=TARGET_FILE_BYTES, help="wanted file size"
    )

    repair = add_command("repair", _repair)
    _add_order_file_args(repair)
    repair.add_argument(
        "--table", required=True, help="raw copy of the orders, stored by province"
    )

    publish = add_command("publish", _publish)
    _add_order_file_args(publish)
    _add_topic_args(publish)
    publish.add_argument(
        "--rounds", type=int, default=1, help="how often to send all rows"
    )

    stream = add_command("stream", _stream, f"modes:\n{_format_help_summaries(MODES)}")
    _add_topic_args(stream)
    stream.add_argument("--mode", choices=MODES, default="inspect", metavar="MODE")
    stream.add_argument("--start", default="earliest", help=start_position.__doc__)
    stream.add_argument(
        "--once", action="store_true", help="consume the backlog and stop"
    )
    stream.add_argument(
        "--interval", default=StreamSettings.interval, help="time between batches"
    )
    stream.add_argument(
        "--batch-size", type=int, help="most Kafka messages, or files, per batch"
    )
    stream.add_argument(
        "--echo", action="store_true", help="also print what each batch emits"
    )
    stream.add_argument(
        "--customers", help="customer CSV files, for the customer check"
    )

    replay = add_command("replay", _replay)
    _add_order_file_args(replay)
    _add_topic_args(replay)
    for sub in (stream, replay):
        sub.add_argument("--checkpoint-root", required=True)
        sub.add_argument("--output-root", required=True)

    query = add_command("query", _query, f"queries:\n{_format_help_summaries(QUERIES)}")
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    query.add_argument(
        "--tables", required=True, help="folder of <table>.parquet inputs"
    )
    query.add_argument(
        "--output", help="folder in which to store the result as the table NAME"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job in a dedicated Spark session."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("ordersieve").setLevel(logging.INFO)
    with build_session(args.master) as spark, scratch_scope(spark):
        args.run(spark, args)
