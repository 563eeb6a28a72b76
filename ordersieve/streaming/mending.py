"""Replay dead letters using later corrections from the source. Values are never inferred.

A replay carries its dead letter's partition and offset in the payload and is stored under that key.
No other valid row has the same key, so replays are traceable and never stored twice.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.functions.cells import readable_time, parse_integer
from ordersieve.functions.payloads import with_payload
from ordersieve.jobs.publish import publish_rows
from ordersieve.operators.lookup import lookup_join
from ordersieve.operators.validation import passes_rules
from ordersieve.plans import rules
from ordersieve.plans.messages import POSITION_COLUMNS, valid_messages
from ordersieve.plans.orders import get_latest_rows, cast_order_columns
from ordersieve.schemas import ORDER_COLUMNS
from ordersieve.sources.scratch import materialize
from ordersieve.streaming.backfill import BackfillStream
from ordersieve.streaming.runner import StreamSettings

# Maps (column, type) to the payload field holding the original dead letter's partition or offset.
_ORIGIN_COLUMNS = {
    ("kafka_partition", "int"): "mends_partition",
    ("kafka_offset", "long"): "mends_offset",
}


class ReplayStream(BackfillStream):
    """Appends a topic's valid replays to the valid-message table."""

    mode = "replay"

    def rows(self, messages: DataFrame) -> DataFrame:
        origin_columns = {
            name: F.get_json_object("raw_value", f"$.{field}").try_cast(data_type)
            for (name, data_type), field in _ORIGIN_COLUMNS.items()
        }
        replays = valid_messages(messages).withColumns(
            origin_columns | {"is_replay": F.lit(True)}
        )
        return replays.dropna(subset=list(POSITION_COLUMNS))


def join_corrections(dead_letters: DataFrame, corrections: DataFrame) -> DataFrame:
    """Join each dead letter to its order's latest correction.

    The join key is the payload's order ID, falling back to the message key. A correction applies
    only if it has a timestamp and the dead letter's timestamp is null or earlier. Returns the
    partition, offset, `outcome` and the correction's raw values in `cells`.
    """
    latest = get_latest_rows(corrections).filter("updated_at_ts IS NOT NULL")
    validated = cast_order_columns(
        latest.withColumn("cells", F.struct(*ORDER_COLUMNS))
    ).select(
        "order_id",
        "updated_at_ts",
        "cells",
        passes_rules(rules.STREAM_RULES).alias("is_valid"),
    )
    payloads = with_payload(dead_letters, F.col("raw_value"))
    keyed_dead_letters = payloads.select(
        *POSITION_COLUMNS, "msg_key", "payload.*"
    ).select(
        *POSITION_COLUMNS,
        F.coalesce(parse_integer("order_id"), parse_integer("msg_key")).alias(
            "order_id"
        ),
        readable_time("updated_at").alias("own_time"),
    )
    is_corrected = F.expr("ifnull(updated_at_ts > own_time, updated_at_ts IS NOT NULL)")
    outcome = (
        F.when(~is_corrected, "NO_CORRECTION")
        .when(F.col("is_valid"), "REPLAYED")
        .otherwise("STILL_INVALID")
    )
    joined = lookup_join(keyed_dead_letters, materialize(validated), ["order_id"])
    return joined.select(*POSITION_COLUMNS, outcome.alias("outcome"), "cells")


def replay_dead_letters(
    dead_letters: DataFrame, corrections: DataFrame, settings: StreamSettings
) -> DataFrame:
    """Publish the corrected dead letters to `settings.topic`, then consume it.

    The topic must be dedicated to replays. Safe to rerun or interrupt at any point. Returns each
    dead letter's partition, offset, `outcome`, `stored_rows` count and stored order columns.
    """
    consumer = ReplayStream(dead_letters.sparkSession, settings)
    outcomes = materialize(join_corrections(dead_letters, corrections))
    pending = consumer.table.lacking(outcomes.filter("outcome = 'REPLAYED'"))
    origin_columns = (
        F.col(name).alias(field) for (name, _), field in _ORIGIN_COLUMNS.items()
    )
    publish_rows(pending.select("cells.*", *origin_columns), settings.topic)

    stored = (
        consumer.drain()
        .result()
        .filter("is_replay")
        .groupBy(*POSITION_COLUMNS)
        .agg(
            F.count("*").alias("stored_rows"),
            F.max(F.struct(*ORDER_COLUMNS)).alias("order"),
        )
    )
    results = outcomes.join(stored, list(POSITION_COLUMNS), "left").fillna(
        {"stored_rows": 0}
    )
    return results.select(*POSITION_COLUMNS, "outcome", "stored_rows", "order.*")
