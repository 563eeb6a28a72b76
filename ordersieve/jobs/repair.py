"""Repair a corrupted, province-partitioned copy of a table from its source."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.functions.cells import number
from ordersieve.operators.compare import row_diff
from ordersieve.operators.lookup import join_null_safe, lookup_join_null_safe
from ordersieve.plans.reconcile import require_matches, compare_province_totals
from ordersieve.sources.parquet_tables import (
    read_by_province,
    record_placeholder_mapping,
    truncate_province_partition,
    write_by_province,
)
from ordersieve.sources.scratch import materialize

log = logging.getLogger(__name__)


def _reconcile_by_province(source: DataFrame, path: str) -> DataFrame:
    """Compare row counts and positive amount totals per province, and count unmatched rows."""
    tables = {
        "source": source,
        "copy": read_by_province(source.sparkSession, path, source.schema),
    }
    positive_amount = F.when(number("amount") > 0, number("amount"))
    typed_tables = {
        name: df.withColumn("amount", positive_amount) for name, df in tables.items()
    }
    totals = compare_province_totals(typed_tables)
    unmatched = row_diff(*tables.values(), screen_by="province")
    diff_counts = unmatched.groupBy("province").agg(F.sum("surplus").alias("differing"))
    return materialize(
        join_null_safe(totals, diff_counts, ["province"], "left").fillna(0)
    )


def repair_copy(source: DataFrame, path: str) -> DataFrame:
    """Sync the table at `path` with the raw orders in `source` and verify that they match.

    Only province partitions with differing rows are overwritten; those missing from the source are
    truncated. Rerunning completes an interrupted repair. Returns each province's `action`, with
    its total and differing row counts before and after the repair.
    """
    record_placeholder_mapping(source, path)
    action = (
        F.when(F.col("copy_rows") == 0, "ADDED")
        .when(F.col("source_rows") == 0, "REMOVED")
        .when(F.col("differing") == 0, "KEPT")
        .otherwise("REPLACED")
    )
    before = _reconcile_by_province(source, path).withColumn("action", action)
    provinces_to_write = before.filter("action IN ('ADDED', 'REPLACED')").select(
        "province"
    )
    if not provinces_to_write.isEmpty():
        write_by_province(
            lookup_join_null_safe(source, provinces_to_write, "province", "semi"),
            path,
            "replace",
        )
    for row in before.filter("action = 'REMOVED'").select("province").collect():
        truncate_province_partition(source.sparkSession, path, row.province)

    after = _reconcile_by_province(source, path)
    require_matches(
        after.withColumn("matches", F.col("differing") == 0), f"{path} still differs"
    )
    log.info("%s equals its source", path)
    before_stats = before.select("province", "action", F.struct("*").alias("before"))
    after_stats = after.select("province", F.struct("*").alias("after"))
    return join_null_safe(before_stats, after_stats, ["province"], "left").selectExpr(
        "province",
        "action",
        "before.copy_rows AS rows_before",
        "ifnull(after.copy_rows, 0) AS rows_after",
        "ifnull(after.copy_amount, 0) AS amount_after",
        "before.differing AS differing_before",
        "ifnull(after.differing, 0) AS differing_after",
    )
