"""Queries that parse and load delivered CSV files line by line, and export the feed to CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersieve.jobs.deliveries import DeliveryTable, run_delivery_job
from ordersieve.plans import deliveries
from ordersieve.queries import sql
from ordersieve.queries.staging import as_delivered_files, inbox_folder
from ordersieve.schemas import LEGACY_ORDER_COLUMNS, ORDER_COLUMNS
from ordersieve.sources import files
from ordersieve.sources.csv_files import read_orders, write_csv
from ordersieve.sources.inputs import read_input
from ordersieve.sources.parquet_tables import write_table
from ordersieve.sources.scratch import create_scratch_folder

_SPLIT_LINES = r"""(
    SELECT *, list_transform(
               regexp_extract_all(content || ',', '((?:"[^"]*")*[^,]*),', 1),
               lambda cell: CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"')
                                 ELSE cell END) AS cells,
           len(regexp_extract_all(content, '"')) % 2 = 1 AS broken, trim(content, ' ') = '' AS blank
    FROM (SELECT *,
                 regexp_replace(line_text, if(is_header, '^\x{FEFF}|\r$', '\r$'), '', 'g') content
          FROM (SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header
                FROM order_file_lines)))"""
_LINES = f"""(
    SELECT *, NOT is_header AND NOT blank AS is_data,
           first_value(cells) OVER (PARTITION BY file_name ORDER BY line_no) AS header
    FROM {_SPLIT_LINES})"""
_BY_POSITION = ", ".join(
    f"nullif(cells[{position}], '') AS {name}"
    for position, name in enumerate(ORDER_COLUMNS, 1)
)
_BY_NAME = ", ".join(
    f"nullif(cells[len(header) + 1 - list_position(list_reverse(header), '{name}')], '') AS {name}"
    for name in ORDER_COLUMNS
)
_NAMED_LINES = f"(SELECT *, {_BY_NAME} FROM {_LINES})"


def _read_file_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_input(spark, sf_dir, "order_file_lines")


def csv_typed_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse CSV lines with the declared schema, keeping all rows and nulling unparseable values."""
    return deliveries.scan_by_position(_read_file_lines(spark, sf_dir))


CSV_TYPED_SCAN_SQL = f"""
SELECT * REPLACE ({sql.parse_bigint("order_id")} AS order_id, {sql.parse_double("amount")} AS amount)
FROM (SELECT file_name, {_BY_POSITION} FROM {_LINES} WHERE is_data)"""


def csv_scan_by_header(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse CSV lines into string columns by header name, regardless of column order."""
    return deliveries.scan_by_header(_read_file_lines(spark, sf_dir))


CSV_SCAN_BY_HEADER_SQL = f"""
SELECT file_name, line_no, {sql.CURRENT} FROM {_NAMED_LINES} WHERE is_data"""


def csv_malformed_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the lines that don't match their file's layout or types, with the reason."""
    malformed = deliveries.malformed_lines(_read_file_lines(spark, sf_dir))
    return write_table(
        malformed, f"{create_scratch_folder(spark, 'delivery')}/malformed_lines"
    )


CSV_MALFORMED_LINES_SQL = f"""
SELECT file_name, line_no, line_text,
       CASE WHEN broken THEN 'BROKEN_QUOTES'
            WHEN cells = header THEN 'REPEATED_HEADER'
            WHEN len(cells) < len(header) THEN 'TOO_FEW_CELLS'
            WHEN len(cells) > len(header) THEN 'TOO_MANY_CELLS'
            WHEN order_id IS NOT NULL AND {sql.parse_bigint("order_id")} IS NULL THEN 'BAD_ORDER_ID'
            WHEN amount IS NOT NULL AND {sql.parse_double("amount")} IS NULL THEN 'BAD_AMOUNT'
       END AS problem
FROM {_NAMED_LINES} WHERE is_data AND problem IS NOT NULL"""


def csv_delivery_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each delivered file's layout, its line counts and whether it can be loaded."""
    return deliveries.build_manifest(_read_file_lines(spark, sf_dir))


CSV_DELIVERY_MANIFEST_SQL = f"""
SELECT *, layout IN ('CURRENT', 'LEGACY') AND data_lines > 0 AS loadable
FROM (SELECT file_name,
             CASE WHEN header = {list(ORDER_COLUMNS)} THEN 'CURRENT'
                  WHEN header = {list(LEGACY_ORDER_COLUMNS)} THEN 'LEGACY'
                  WHEN list_sort(header) = {sorted(ORDER_COLUMNS)} THEN 'REORDERED'
                  ELSE 'UNKNOWN' END AS layout,
             count(*) FILTER (is_data) AS data_lines,
             count(*) FILTER (blank AND NOT is_header) AS blank_lines,
             count(*) FILTER (is_data AND (broken OR len(cells) <> len(header))) AS ragged_lines
      FROM {_LINES} GROUP BY ALL)"""


def append_delivery_once(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the delivered files into a table and return the stored totals per file.

    To exercise idempotency, the first file is loaded alone, then all files are loaded twice.
    """
    lines = _read_file_lines(spark, sf_dir)
    first_file = lines.agg(F.min("file_name")).first()[0]
    table = DeliveryTable(spark, create_scratch_folder(spark, "deliveries"))
    for batch in (lines.filter(F.col("file_name") == first_file), lines, lines):
        table.load(batch)
    return table.totals_per_file()


STORED_TOTALS_PER_FILE_SQL = f"""
SELECT file_name, count(*) FILTER (loaded) AS stored_rows,
       coalesce(sum(amount) FILTER (loaded), 0) AS stored_amount
FROM (SELECT *, is_data AND NOT broken AND {sql.VALID} AS loaded FROM {sql.cast_order_columns(_NAMED_LINES)})
GROUP BY file_name"""


def delivery_load_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the load job and return each file's malformed, invalid and stored row counts.

    To exercise idempotency, the job runs on one file, then twice on all files.
    """
    lines = _read_file_lines(spark, sf_dir)
    output_dir = create_scratch_folder(spark, "load-job")
    with as_delivered_files(lines) as inbox:
        for input_path in (
            *files.glob_paths(spark, f"{inbox}/file=*")[:1],
            inbox,
            inbox,
        ):
            summary = run_delivery_job(spark, input_path, output_dir)
    file_names = lines.select(
        inbox_folder(F.col("file_name")).alias("folder"), "file_name"
    ).distinct()
    folder = F.regexp_extract("file_name", r"/file=(\w+)/[^/]+$", 1)
    summary_by_folder = summary.withColumn("folder", folder).drop("file_name")
    return file_names.join(summary_by_folder, "folder").drop("folder")


LOADED_FILES_SQL = f"""
WITH manifest AS ({CSV_DELIVERY_MANIFEST_SQL}), malformed AS ({CSV_MALFORMED_LINES_SQL}),
fates AS (
    SELECT file_name, amount, CASE WHEN problem IS NOT NULL THEN 'malformed'
                                   WHEN {sql.VALID} THEN 'stored' ELSE 'invalid' END AS fate
    FROM {sql.cast_order_columns(_NAMED_LINES)} LEFT JOIN malformed USING (file_name, line_no) WHERE is_data)
SELECT manifest.file_name, layout, data_lines, loadable::BIGINT AS times_loaded,
       count(*) FILTER (fate = 'malformed') AS malformed_lines,
       count(*) FILTER (fate = 'invalid') AS invalid_rows,
       count(*) FILTER (fate = 'stored') AS stored_rows,
       coalesce(sum(amount) FILTER (fate = 'stored'), 0) AS stored_amount
FROM manifest LEFT JOIN fates ON loadable AND manifest.file_name = fates.file_name GROUP BY ALL"""


def raw_feed_csv_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the raw feed to CSV and read it back."""
    path = f"{create_scratch_folder(spark, 'export')}/order_feed"
    write_csv(read_input(spark, sf_dir, "order_feed"), path)
    return read_orders(spark, path, multi_line=True)


RAW_FEED_SQL = f"SELECT * FROM {sql.nullify_empty('order_feed')}"
