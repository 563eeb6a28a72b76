"""Publish orders from CSV files as keyed JSON messages."""

import logging

from pyspark.sql import DataFrame, SparkSession

from ordersieve.functions.payloads import with_send_time
from ordersieve.plans.messages import to_messages
from ordersieve.schemas import ORDER_COLUMNS
from ordersieve.sources import files
from ordersieve.sources.csv_files import read_csv_by_name
from ordersieve.sources.topics import Topic

log = logging.getLogger(__name__)


def publish_rows(raw_orders: DataFrame, topic: Topic, rounds: int = 1) -> int:
    """Publish each row `rounds` times without validation; return the number of messages written."""
    if rounds < 1:
        raise ValueError(f"rounds must be at least 1, not {rounds}")
    sent_count = topic.send(to_messages(raw_orders), rounds, stamp=with_send_time)
    log.info("sent %d messages to %s", sent_count, topic)
    return sent_count


def run_publish_job(
    spark: SparkSession,
    orders_path: str,
    topic: Topic,
    rounds: int = 1,
    multi_line: bool = False,
) -> int:
    """Publish the CSV files at `orders_path`, matching columns by header name.

    Raises if no files match or they contain no rows.
    """
    if not files.any_match(spark, orders_path):
        raise FileNotFoundError(orders_path)
    raw_orders = read_csv_by_name(spark, orders_path, ORDER_COLUMNS, multi_line)
    if raw_orders.isEmpty():
        raise ValueError(f"{orders_path} holds no order rows")
    return publish_rows(raw_orders, topic, rounds)
