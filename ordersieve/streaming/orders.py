"""Streaming jobs that track each order's state across messages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersieve.functions.money import combine_amount, split_amount
from ordersieve.functions.times import seconds_between
from ordersieve.plans.messages import POSITION_COLUMNS, valid_messages
from ordersieve.plans.orders import CANCELLED, PAID, PENDING
from ordersieve.plans.reports import finalise_report, sum_columns
from ordersieve.session import cached
from ordersieve.sources.layered import LayeredTable, id_range_start
from ordersieve.streaming.runner import StreamSettings, TableStreamJob

_ON_TIME_SECONDS = 86_400
_PAIR = ("customer_id", "province")
_PAIR_RANGES = 8
_METRIC_COLUMNS = (
    "total_orders",
    "success_orders",
    "failed_orders",
    "amount_units",
    "amount_remainder",
)
_METRIC_TYPES = (
    "total_orders bigint, success_orders bigint, failed_orders bigint, "
    "amount_units decimal(38,0), amount_remainder double"
)


class PerOrderStream(TableStreamJob):
    """Base class for jobs that upsert one row per order."""

    keys = ("order_id",)
    output_mode = "update"

    def key_range(self) -> Column:
        return id_range_start("order_id")


class LatestOrderStream(PerOrderStream):
    """Keeps the latest valid message per order, breaking ties by highest partition and offset."""

    mode = "latest"
    schema = (
        "order_id bigint, customer_id string, province string, amount double, status string, "
        "order_date string, updated_at_ts timestamp_ntz, kafka_partition int, kafka_offset bigint"
    )

    def rows(self, messages: DataFrame) -> DataFrame:
        return _get_latest_messages(messages)


def _get_latest_messages(messages: DataFrame) -> DataFrame:
    value_columns = ("customer_id", "province", "amount", "status", "order_date")
    latest = F.max(F.struct("updated_at_ts", *POSITION_COLUMNS, *value_columns)).alias(
        "newest"
    )
    return (
        valid_messages(messages)
        .groupBy("order_id")
        .agg(latest)
        .select("order_id", "newest.*")
    )


class CurrentReportStream(TableStreamJob):
    """Maintains a province report that counts each order once, using its latest valid message.

    Each batch retracts the stored versions of its orders and adds the new ones, aggregating first
    by province and customer and then by province. A customer is counted in a province while they
    have at least one order there. Only affected rows are re-aggregated and written.
    """

    mode = "current-report"
    schema = f"province string, total_customers bigint, {_METRIC_TYPES}"
    output_mode = "update"

    def __init__(self, spark: SparkSession, settings: StreamSettings):
        super().__init__(spark, settings)
        order_schema = LatestOrderStream.schema
        id_range = id_range_start("order_id")
        self._orders = LayeredTable(
            spark, f"{self.output}/orders", order_schema, ["order_id"], id_range
        )
        change_field = f"change struct<total_customers bigint, {_METRIC_TYPES}>"
        pair_schema = (
            f"customer_id string, province string, {_METRIC_TYPES}, {change_field}"
        )
        hash_bucket = F.pmod(F.hash("customer_id"), F.lit(_PAIR_RANGES))
        self._pairs = LayeredTable(
            spark, f"{self.output}/pairs", pair_schema, _PAIR, hash_bucket
        )

    def rows(self, messages: DataFrame) -> DataFrame:
        return _get_latest_messages(messages)

    def store(self, table: LayeredTable, batch: DataFrame, batch_id: int) -> None:
        """Apply a batch. Each step starts from the pre-batch state, so retries are safe."""
        self._orders.add(batch, batch_id)
        with cached(self._moves(batch_id)) as deltas:
            stored_pairs = self._pairs.read_keys(deltas, as_of=batch_id - 1)
            self._pairs.add(_apply_metric_deltas(stored_pairs, deltas), batch_id)
        changes = self._pairs.written_by(batch_id).select("province", "change.*")
        grouped = table.read().unionByName(changes).groupBy("province")
        report = grouped.agg(*sum_columns("total_customers", *_METRIC_COLUMNS)).filter(
            "total_orders > 0"
        )
        table.replace(report, batch_id)
        for state_table in (self._orders, self._pairs):
            self.tidy(state_table)

    def result(self) -> DataFrame:
        amount = combine_amount(F.col("amount_units"), F.col("amount_remainder"))
        return finalise_report(self.table().read().withColumn("total_amount", amount))

    def _moves(self, batch_id: int) -> DataFrame:
        """Return per-order metric deltas that add a batch's versions and retract the old ones."""
        added = self._orders.written_by(batch_id)
        retracted = self._orders.read_keys(added, as_of=batch_id - 1)
        return _to_metric_deltas(added, 1).unionByName(_to_metric_deltas(retracted, -1))


def _apply_metric_deltas(stored: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return the updated metrics and net `change` for each affected customer-province pair."""

    def sum_deltas(name: str) -> Column:
        return F.sum(F.when(F.col("is_move"), F.col(name)))

    updated_count = F.sum("total_orders")
    membership_delta = F.sign(updated_count) - F.sign(
        updated_count - sum_deltas("total_orders")
    )
    customer_delta = F.when(F.isnull("customer_id"), 0).otherwise(membership_delta)
    change = F.struct(customer_delta, *(sum_deltas(name) for name in _METRIC_COLUMNS))
    return (
        deltas.withColumn("is_move", F.lit(True))
        .unionByName(stored.drop("change").withColumn("is_move", F.lit(False)))
        .groupBy(*_PAIR)
        .agg(*sum_columns(*_METRIC_COLUMNS), change.alias("change"))
    )


def _to_metric_deltas(orders: DataFrame, sign: int) -> DataFrame:
    """Convert each order to metric deltas. A negative `sign` produces retractions."""
    status = F.col("status")
    counts = (F.lit(1), (status == PAID).cast("int"), (status == CANCELLED).cast("int"))
    metrics = (
        *(F.coalesce(count, F.lit(0)) for count in counts),
        *split_amount(F.col("amount")),
    )
    deltas = (metric if sign > 0 else -metric for metric in metrics)
    return orders.select(*_PAIR, *deltas).toDF(*_PAIR, *_METRIC_COLUMNS)


class PaymentWaitStream(PerOrderStream):
    """Tracks whether each order that was ever pending was paid within a day, late or not at all."""

    mode = "payment-wait"
    schema = (
        "order_id bigint, pending_at timestamp_ntz, paid_at timestamp_ntz, wait_seconds bigint, "
        "outcome string"
    )

    def rows(self, messages: DataFrame) -> DataFrame:
        status = F.col("status")
        updated_at = F.col("updated_at_ts")
        wait_seconds = seconds_between("pending_at", "paid_at")
        outcome = (
            F.when(wait_seconds <= _ON_TIME_SECONDS, "ON_TIME")
            .when(wait_seconds.isNotNull(), "LATE")
            .when(F.col("cancelled"), "CANCELLED")
            .otherwise("OPEN")
        )
        return (
            valid_messages(messages)
            .filter(updated_at.isNotNull() & status.isin(PENDING, PAID, CANCELLED))
            .groupBy("order_id")
            .agg(
                F.min(F.when(status == PENDING, updated_at)).alias("pending_at"),
                F.min(F.when(status == PAID, updated_at)).alias("paid_at"),
                F.bool_or(status == CANCELLED).alias("cancelled"),
            )
            .filter("pending_at IS NOT NULL")
            .withColumns({"wait_seconds": wait_seconds, "outcome": outcome})
        )
