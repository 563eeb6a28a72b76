"""Queries that write order tables and inspect the stored output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersieve.jobs.compaction import compact
from ordersieve.jobs.inspection import run_inspection_job
from ordersieve.jobs.outputs import (
    PARTITIONED_TABLE,
    VALID_TABLE,
    get_storage_layout,
    write_valid_and_quarantined,
    write_valid_orders,
)
from ordersieve.jobs.quality import verify_write_modes
from ordersieve.jobs.repair import repair_copy
from ordersieve.operators.compare import row_diff
from ordersieve.operators.ranking import most_frequent
from ordersieve.plans import orders, profiles, reconcile
from ordersieve.plans.messages import POSITION_COLUMNS
from ordersieve.queries import sql
from ordersieve.queries.staging import as_csv_files, in_several_batches
from ordersieve.schemas import LEGACY_ORDER_COLUMNS
from ordersieve.session import cached
from ordersieve.sources.inputs import read_feeds, read_input
from ordersieve.sources.parquet_tables import (
    append_rows,
    read_by_province,
    read_province_partition,
    store_by_province,
    write_by_province,
    write_table,
)
from ordersieve.sources.scratch import create_scratch_folder
from ordersieve.streaming.events import AppendStream
from ordersieve.streaming.runner import StreamSettings


def _read_valid_rows(
    spark: SparkSession, sf_dir: str, name: str = "order_feed"
) -> DataFrame:
    return orders.valid_rows(read_input(spark, sf_dir, name))


def _read_archive_and_copy(spark: SparkSession, sf_dir: str) -> list[DataFrame]:
    return [
        read_input(spark, sf_dir, name)
        for name in ("order_archive", "order_archive_copy")
    ]


def union_feed_layouts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union the six-column archive with the seven-column feed and return the stored table."""
    archive_df, feed_df = (
        read_input(spark, sf_dir, name) for name in ("order_archive", "order_feed")
    )
    return write_table(
        orders.union_layouts(archive_df, feed_df),
        f"{create_scratch_folder(spark, 'union')}/orders",
    )


UNION_FEED_LAYOUTS_SQL = f"""
SELECT 'CURRENT' AS layout, {sql.CURRENT}, false AS superseded FROM {sql.FEED}
UNION ALL
SELECT 'LEGACY', {sql.LEGACY}, NULL, coalesce(order_id IN (SELECT order_id FROM order_feed), false)
FROM {sql.ARCHIVE}"""


def stored_schema_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the archive's three data quality tables and report their schemas as read back."""
    with cached(
        orders.validate_quality(read_input(spark, sf_dir, "order_archive"))
    ) as validated_df:
        return reconcile.schema_report(
            write_valid_and_quarantined(
                validated_df, create_scratch_folder(spark, "quality")
            )
        )


def write_mode_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the row count and total amount after an overwrite, an append and another overwrite."""
    path = f"{create_scratch_folder(spark, 'write-modes')}/{VALID_TABLE}"
    return verify_write_modes(
        _read_valid_rows(spark, sf_dir), read_input(spark, sf_dir, "new_orders"), path
    )


WRITE_MODE_CHECK_SQL = f"""
WITH valid AS (SELECT amount FROM {sql.FEED} WHERE {sql.VALID})
SELECT 1 AS write_no, 'overwrite' AS write_mode, count(*) AS row_count,
       coalesce(sum(amount), 0) AS total_amount FROM valid
UNION ALL SELECT 2, 'append', count(*), coalesce(sum(amount), 0)
          FROM (SELECT amount FROM valid UNION ALL SELECT amount FROM new_orders)
UNION ALL SELECT 3, 'overwrite', count(*), coalesce(sum(amount), 0) FROM valid"""


def append_new_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the valid archive rows, then append manual orders with different column types."""
    path = f"{create_scratch_folder(spark, 'append')}/{VALID_TABLE}"
    write_table(_read_valid_rows(spark, sf_dir, "order_archive"), path)
    return append_rows(read_input(spark, sf_dir, "new_orders"), path)


ARCHIVE_WITH_NEW_ORDERS_SQL = f"""
SELECT {sql.LEGACY} FROM {sql.ARCHIVE} WHERE {sql.VALID}
UNION ALL
SELECT order_id, nullif(customer_id, ''), nullif(province, ''), amount::DOUBLE, nullif(status, ''),
       nullif(order_date, '')
FROM new_orders"""


def province_folder_read(
    spark: SparkSession, sf_dir: str, province: str | None = None
) -> DataFrame:
    """Read valid rows from a single province partition, defaulting to the largest by row count."""
    path = f"{create_scratch_folder(spark, 'quality')}/{PARTITIONED_TABLE}"
    stored_df = store_by_province(_read_valid_rows(spark, sf_dir), path)
    if province is None:
        counts_df = stored_df.groupBy("province").count()
        province = counts_df.agg(most_frequent(F.col("province"), "count")).first()[0]
    return read_province_partition(spark, path, province, stored_df.schema)


LARGEST_PROVINCE_ROWS_SQL = f"""
WITH valid AS (SELECT {sql.LEGACY} FROM {sql.FEED} WHERE {sql.VALID})
SELECT * FROM valid WHERE province = (
    SELECT province FROM valid GROUP BY province ORDER BY count(*) DESC, province LIMIT 1)"""


def storage_layout_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count directories, files, bytes and rows in the unpartitioned and partitioned tables."""
    with cached(_read_valid_rows(spark, sf_dir)) as valid_df:
        return get_storage_layout(
            write_valid_orders(valid_df, create_scratch_folder(spark, "quality"))
        )


def readback_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write both tables of accepted orders and reconcile them row by row with the source."""
    output_dir = create_scratch_folder(spark, "report")
    accepted_df = orders.accepted_orders(*read_feeds(spark, sf_dir))
    with cached(accepted_df.select(*orders.CURRENT_COLUMNS)) as source_df:
        return reconcile.readback_report(
            source_df, write_valid_orders(source_df, output_dir)
        )


READBACK_CHECK_SQL = f"""
SELECT unnest(['valid_orders', 'valid_orders_partitioned']) AS table_name,
       count(*) AS rows_before, count(*) AS rows_after, coalesce(sum(amount), 0) AS amount_before,
       coalesce(sum(amount), 0) AS amount_after, 0::BIGINT AS differing_rows, true AS matches
FROM {sql.ACCEPTED}"""


def copy_row_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return rows whose occurrence counts differ between the archive and its migrated copy."""
    return row_diff(*_read_archive_and_copy(spark, sf_dir), screen_by="province")


COPY_ROW_DIFF_SQL = f"""
WITH original AS {sql.nullify_empty("order_archive", LEGACY_ORDER_COLUMNS)},
     migrated AS {sql.nullify_empty("order_archive_copy", LEGACY_ORDER_COLUMNS)}
SELECT *, 'SOURCE_ONLY' AS side, count(*) AS surplus
FROM (FROM original EXCEPT ALL FROM migrated) GROUP BY ALL
UNION ALL
SELECT *, 'COPY_ONLY', count(*) FROM (FROM migrated EXCEPT ALL FROM original) GROUP BY ALL"""


def copy_province_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile row counts and total amounts per province between the archive and its copy."""
    return reconcile.province_diff(
        *map(orders.normalised, _read_archive_and_copy(spark, sf_dir))
    )


COPY_PROVINCE_DIFF_SQL = f"""
WITH original AS (
    SELECT province, count(*) AS source_rows, coalesce(fsum(amount), 0) AS source_amount
    FROM {sql.ARCHIVE} GROUP BY province),
migrated AS (
    SELECT province, count(*) AS copy_rows, coalesce(fsum(amount), 0) AS copy_amount
    FROM {sql.cast_order_columns(sql.nullify_empty("order_archive_copy", LEGACY_ORDER_COLUMNS))} GROUP BY province)
SELECT coalesce(original.province, migrated.province) AS province,
       source_rows, copy_rows, source_amount, copy_amount,
       CASE WHEN copy_rows IS NULL THEN 'SOURCE_ONLY' WHEN source_rows IS NULL THEN 'COPY_ONLY'
            WHEN source_rows <> copy_rows OR abs(source_amount - copy_amount) >= 0.000001
            THEN 'DIFFERENT' ELSE 'SAME' END AS verdict
FROM original FULL JOIN migrated ON original.province IS NOT DISTINCT FROM migrated.province"""


def copy_repair_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repair the stored copy from the archive and report actions and verification per province."""
    archive_df, copy_df = _read_archive_and_copy(spark, sf_dir)
    path = f"{create_scratch_folder(spark, 'repair')}/order_archive_copy"
    write_by_province(copy_df, path)
    return repair_copy(archive_df, path)


REPAIRED_PROVINCES_SQL = f"""
WITH counted AS (
    SELECT {sql.LEGACY}, count(*) FILTER (original) AS wanted,
           count(*) FILTER (NOT original) AS found
    FROM (SELECT *, true AS original FROM {sql.nullify_empty("order_archive", LEGACY_ORDER_COLUMNS)}
          UNION ALL SELECT *, false FROM {sql.nullify_empty("order_archive_copy", LEGACY_ORDER_COLUMNS)})
    GROUP BY ALL)
SELECT province,
       CASE WHEN sum(found) = 0 THEN 'ADDED' WHEN sum(wanted) = 0 THEN 'REMOVED'
            WHEN bool_and(wanted = found) THEN 'KEPT' ELSE 'REPLACED' END AS action,
       sum(found)::BIGINT AS rows_before, sum(wanted)::BIGINT AS rows_after,
       coalesce(sum(amount * wanted) FILTER (amount_ok), 0) AS amount_after,
       sum(abs(wanted - found))::BIGINT AS differing_before, 0::BIGINT AS differing_after
FROM {sql.cast_order_columns("counted")} GROUP BY province"""


def batch_inspection_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run both batch jobs on CSV inputs and report output rows, amounts, layout and schemas."""
    output_dirs = create_scratch_folder(spark, "quality-job"), create_scratch_folder(
        spark, "report-job"
    )
    with as_csv_files(spark, sf_dir, "order_feed", "customer_feed") as input_paths:
        return run_inspection_job(
            spark, *input_paths, *output_dirs, multi_line=True
        ).drop("schema_drift")


def compact_small_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact the append stream's output from several micro-batches and summarise by province."""
    scratch_dir = create_scratch_folder(spark, "compaction")
    with in_several_batches(spark, sf_dir) as topic:
        stream = AppendStream(spark, StreamSettings.under(scratch_dir, topic)).drain()
    schema = stream.result().schema
    file_counts_df = compact(
        spark, stream.output, f"{scratch_dir}/compacted", schema=schema
    )
    totals_df = (
        read_by_province(spark, f"{scratch_dir}/compacted", schema)
        .groupBy("province")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(*POSITION_COLUMNS).alias("distinct_positions"),
            F.sum("amount").alias("total_amount"),
        )
    )
    return totals_df.join(file_counts_df, "province")


def partition_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the partition count, sizes and skew for each candidate partition column."""
    return profiles.partition_column_profile(_read_valid_rows(spark, sf_dir))


PARTITION_COLUMN_PROFILE_SQL = f"""
WITH folders AS (
    SELECT candidate, count(*) AS size
    FROM (SELECT unnest(['province', 'status', 'order_date', 'order_month', 'customer_id',
                         'order_id']) AS candidate,
                 unnest([province, status, order_date, order_date[1:7], customer_id,
                         order_id::VARCHAR]) AS folder
          FROM {sql.FEED} WHERE {sql.VALID})
    GROUP BY candidate, folder)
SELECT candidate, count(*) AS folders, min(size) AS min_rows,
       list(size ORDER BY size)[(count(*) + 1) // 2] AS median_rows, max(size) AS max_rows,
       count(*) FILTER (size < 100) AS small_folders, max(size) / sum(size) AS largest_share
FROM folders GROUP BY candidate"""
