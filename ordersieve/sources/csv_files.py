"""Read and write CSV files with a header: doubled quotes, literal backslashes and no trimming."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordersieve.functions.cells import is_blank, parse_integer
from ordersieve.functions.csv_cells import (
    clean_header_line,
    find_column_index,
    split_csv_line,
)
from ordersieve.operators.lookup import lookup_join
from ordersieve.schemas import CUSTOMER_COLUMNS, ORDER_COLUMNS, text_schema
from ordersieve.sources.scratch import materialize

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # Defaults to the NUL character, which the reader would then drop from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Cap files at about 128 MB of order rows, since a multiline CSV file is read by a single task.
ROWS_PER_FILE = 1_500_000


def read_csv(
    spark: SparkSession, path: str, columns: tuple[str, ...], multi_line: bool = False
) -> DataFrame:
    """Read `columns` by position as strings. Missing fields are null and extra ones are dropped.

    Set `multi_line` if quoted fields may contain line breaks. Spark cannot split multiline files
    across tasks, so they should be of moderate size.
    """
    reader = spark.read.schema(text_schema(columns))
    return reader.options(**_CSV_OPTIONS, multiLine=multi_line).csv(path)


def _read_headers(spark: SparkSession, path: str) -> DataFrame:
    """Parse each file's first non-blank line as its header, assuming it is in the first block."""
    lines = spark.read.text(path).filter("_metadata.file_block_start = 0")
    indexed_lines = lines.filter(~is_blank("value")).select(
        "_metadata.file_path", "value", F.monotonically_increasing_id().alias("place")
    )
    first_lines = indexed_lines.groupBy("file_path").agg(
        F.min_by("value", "place").alias("value")
    )
    return first_lines.select(
        "file_path", split_csv_line(clean_header_line(F.col("value"))).alias("header")
    )


def read_csv_by_name(
    spark: SparkSession, path: str, columns: tuple[str, ...], multi_line: bool = False
) -> DataFrame:
    """Read `columns` as strings, matched against each file's header. Missing columns are null.

    By default, Spark takes the header from one file and applies it to all files by position.
    """
    headers = materialize(_read_headers(spark, path))
    header_differs = F.col("header") != F.lit(list(columns))
    max_columns, has_mismatch = headers.agg(
        F.max(F.size("header")), F.bool_or(header_differs)
    ).first()
    if not has_mismatch:
        return read_csv(spark, path, columns, multi_line)

    positional_columns = tuple(f"cell_{index}" for index in range(max_columns))
    raw_df = read_csv(spark, path, positional_columns, multi_line).select(
        "_metadata.file_path", F.array(*positional_columns).alias("cells")
    )
    column_indexes = headers.select(
        "file_path",
        *(find_column_index(F.col("header"), name).alias(name) for name in columns),
    )
    joined_df = lookup_join(raw_df, column_indexes, ["file_path"])
    return joined_df.select(
        *(F.get("cells", F.col(name)).alias(name) for name in columns)
    )


def read_orders(
    spark: SparkSession,
    path: str,
    columns: tuple[str, ...] = ORDER_COLUMNS,
    multi_line: bool = False,
) -> DataFrame:
    """Read raw orders in the current or legacy schema. An unparsable order_id becomes null."""
    raw_df = read_csv(spark, path, columns, multi_line)
    return raw_df.withColumn("order_id", parse_integer("order_id"))


def read_customers(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read raw customer records as strings."""
    return read_csv(spark, path, CUSTOMER_COLUMNS, multi_line)


def read_lines(
    spark: SparkSession, path: str, scratch_dir: str | None = None
) -> DataFrame:
    """Read text files as (file_name, line_no, line_text), numbering each file's lines from 1.

    A large file is split across tasks. To avoid a sort, a line's number is its position in its block
    plus the line counts of the preceding blocks. Lines are materialized in the shared `scratch_dir`.
    """
    block_keys = ["file_name", "block_start"]
    indexed_lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line_text"),
    )
    lines = materialize(indexed_lines, scratch_dir)
    block_stats = lines.groupBy(*block_keys).agg(
        F.count("*").alias("length"), F.max("place").alias("last")
    )
    running_count = F.sum("length").over(
        Window.partitionBy("file_name").orderBy("block_start")
    )
    block_offsets = materialize(
        block_stats.select(*block_keys, (running_count - F.col("last")).alias("shift")),
        scratch_dir,
    )
    joined_df = lookup_join(lines, block_offsets, block_keys)
    return joined_df.selectExpr("file_name", "place + shift AS line_no", "line_text")


def write_csv(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Overwrite `path` with CSV files. Values round-trip, except that empty strings become null."""
    df.write.mode("overwrite").options(
        **_CSV_OPTIONS, maxRecordsPerFile=rows_per_file
    ).csv(path)


def write_report_csv(report: DataFrame, path: str, sort_by: str) -> None:
    """Overwrite `path` with one sorted CSV file. Use only for aggregated, human-readable reports."""
    sorted_df = report.coalesce(1).sortWithinPartitions(sort_by)
    sorted_df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_report_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a report using its header for column names, casting the columns found in `schema`."""
    raw_df = spark.read.options(**_CSV_OPTIONS, multiLine=True).csv(path)
    matching_fields = (field for field in schema if field.name in raw_df.columns)
    return raw_df.withColumns(
        {f.name: F.col(f.name).try_cast(f.dataType) for f in matching_fields}
    )
