"""Read the raw input tables, stored in a single directory as `<name>.parquet`."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from ordersieve import schemas
from ordersieve.functions.cells import empty_as_null

_RAW_TABLE_SCHEMAS = {
    "order_feed": schemas.RAW_ORDER_SCHEMA,
    "order_delta": schemas.RAW_ORDER_SCHEMA,
    "order_archive": schemas.RAW_LEGACY_ORDER_SCHEMA,
    "order_archive_copy": schemas.RAW_LEGACY_ORDER_SCHEMA,
    "new_orders": schemas.MANUAL_ORDER_SCHEMA,
    "customer_feed": schemas.RAW_CUSTOMER_SCHEMA,
}
TABLE_SCHEMAS = {
    **_RAW_TABLE_SCHEMAS,
    "order_topic": schemas.MESSAGE_SCHEMA,
    "order_file_lines": schemas.FILE_LINE_SCHEMA,
}


def input_path(input_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{input_dir.rstrip('/')}/{table_name}.parquet"


def read_input(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read an input table. In raw CSV tables, empty strings become null to match the CSV reader."""
    schema = TABLE_SCHEMAS[table_name]
    df = spark.read.schema(schema).parquet(input_path(input_dir, table_name))
    if table_name not in _RAW_TABLE_SCHEMAS:
        return df
    string_columns = [field.name for field in schema if field.dataType == StringType()]
    return df.withColumns({name: empty_as_null(F.col(name)) for name in string_columns})


def read_feeds(spark: SparkSession, input_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the order feed and the customer feed."""
    return read_input(spark, input_dir, "order_feed"), read_input(
        spark, input_dir, "customer_feed"
    )


def inline_rows(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from literal rows, with an explicit schema to avoid type inference."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
