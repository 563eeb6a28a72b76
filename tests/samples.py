"""Builders for small test datasets. All orders and customers are synthetic."""

import json
from datetime import datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession

from ordersieve import schemas
from ordersieve.sources.inputs import inline_rows

VALID_CELLS = {
    "customer_id": "C1",
    "province": "North",
    "amount": "100",
    "status": "paid",
    "order_date": "2024-03-01",
    "updated_at": "2024-03-01 10:00:00",
}
ORDER_HEADER = ",".join(schemas.ORDER_COLUMNS)


def order(order_id: int | str | None, **overrides: str | None) -> tuple:
    """Build a raw order row from valid defaults and the given overrides."""
    return (order_id, *(VALID_CELLS | overrides).values())


def make_feed_df(spark: SparkSession, *orders: tuple) -> DataFrame:
    return inline_rows(spark, orders, schemas.RAW_ORDER_SCHEMA)


def make_customers_df(spark: SparkSession, *customer_ids: str) -> DataFrame:
    rows = [
        (customer_id, f"Name of {customer_id}", "Individual")
        for customer_id in customer_ids
    ]
    return inline_rows(spark, rows, schemas.RAW_CUSTOMER_SCHEMA)


def make_message(
    offset: int,
    value: tuple | str | bytes | None,
    partition: int = 0,
    sent_at: datetime = datetime(2024, 3, 1, 10),
) -> tuple:
    """Build a Kafka message row from a raw value, or from an order tuple serialized as JSON."""
    if isinstance(value, tuple):
        cells = ("" if cell is None else str(cell) for cell in value)
        fields = dict(
            zip(schemas.PAYLOAD_FIELDS, (*cells, f"{sent_at.isoformat()}+00:00"))
        )
        value = json.dumps(fields)
    payload = value.encode() if isinstance(value, str) else value
    return (b"key", payload, "orders", partition, offset, sent_at, 0)


def make_messages_df(spark: SparkSession, *messages: tuple) -> DataFrame:
    return inline_rows(spark, messages, schemas.MESSAGE_SCHEMA)


def evaluate(spark: SparkSession, expression: Column, values: list[str | None]) -> list:
    """Evaluate an expression on a `cell` column holding the given values and return the results."""
    df = inline_rows(spark, [(value,) for value in values], "cell string")
    return [row[0] for row in df.select(expression).collect()]


def write_lines(path: Path, *lines: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)


def list_data_files(directory: Path | str) -> dict[str, int]:
    """Map each Parquet file under a directory to its modification time in nanoseconds."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(directory).rglob("*.parquet")
    }


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
