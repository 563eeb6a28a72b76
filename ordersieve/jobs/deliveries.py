"""Incremental, exactly-once ingestion of delivered files.

In its output directory, the job overwrites `manifest`, which describes the latest input files,
and appends to `orders`, `malformed_lines`, `invalid_orders` and `loaded_files`.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersieve.operators.compare import union_with_label
from ordersieve.operators.lookup import lookup_join, measure_bytes
from ordersieve.operators.validation import get_failed_rows, get_passed_rows
from ordersieve.plans.deliveries import validate_lines, build_manifest, valid_lines
from ordersieve.plans.reconcile import require_matches
from ordersieve.session import run_concurrently
from ordersieve.sources.csv_files import read_lines
from ordersieve.sources.layered import LayeredTable
from ordersieve.sources.parquet_tables import read_table, write_table
from ordersieve.sources.scratch import materialize, temporary_folder

log = logging.getLogger(__name__)

_ORDERS_SCHEMA = (
    "file_name string, line_no bigint, order_id bigint, customer_id string, province string, "
    "amount double, status string, order_date string, updated_at string"
)


class DeliveryTable:
    """A table of valid rows from all ingested files, with a commit log of those files.

    A load writes its rows and then its log entry under the same load ID; only the log entry
    commits it. Rows from an interrupted load are invisible and are overwritten by the next load.
    """

    _SCHEMAS = {"orders": _ORDERS_SCHEMA}
    _RECORD = "file_name string"

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._record = LayeredTable(spark, f"{path}/loaded_files", self._RECORD)
        self._tables = {
            name: LayeredTable(spark, f"{path}/{name}", schema)
            for name, schema in self._SCHEMAS.items()
        }

    def read(self, table_name: str) -> DataFrame:
        """Read the rows of all committed loads from the given table."""
        return self._tables[table_name].read(as_of=self._record.last_layer)

    def orders(self) -> DataFrame:
        """Return the stored orders with their source file names and line numbers."""
        return self.read("orders")

    def loaded_files(self) -> DataFrame:
        """Return all loaded files, including those with no valid rows."""
        return self._record.read()

    def load(self, lines_df: DataFrame) -> bool:
        """Append rows from files not yet loaded. Return False if there are no files to load."""
        pending_df = self._admit(lines_df).join(
            self.loaded_files(), "file_name", "left_anti"
        )
        with temporary_folder(self._spark, "delivery") as temp_folder:
            new_files_df = materialize(pending_df, temp_folder)
            if not (size_bytes := measure_bytes(new_files_df)):
                log.info("no offered file is left to load")
                return False
            load_id = self._record.last_layer + 1
            new_lines_df = lookup_join(
                lines_df,
                new_files_df,
                ["file_name"],
                "left_semi",
                table_bytes=size_bytes,
            )
            self._store(new_files_df, new_lines_df, load_id, temp_folder)
            self._record.add(new_files_df, load_id)
        log.info("finished load %d", load_id)
        return True

    def totals_per_file(self) -> DataFrame:
        """Return the stored row count and total amount for each loaded file."""
        totals_df = (
            self.orders()
            .groupBy("file_name")
            .agg(
                F.count("*").alias("stored_rows"),
                F.sum("amount").alias("stored_amount"),
            )
        )
        return (
            self.loaded_files()
            .select("file_name")
            .join(totals_df, "file_name", "left")
            .fillna(0)
        )

    def _admit(self, lines_df: DataFrame) -> DataFrame:
        return lines_df.select("file_name").distinct()

    def _store(
        self,
        new_files_df: DataFrame,
        lines_df: DataFrame,
        load_id: int,
        temp_folder: str,
    ) -> None:
        self._tables["orders"].add(valid_lines(lines_df), load_id)


class CheckedDeliveryTable(DeliveryTable):
    """A `DeliveryTable` that rejects invalid files and reconciles line counts for accepted ones.

    Rejected files are not added to the commit log, so they can be corrected and redelivered.
    """

    _SCHEMAS = {
        "orders": _ORDERS_SCHEMA,
        "malformed_lines": "file_name string, line_no bigint, line_text string, problem string",
        "invalid_orders": f"{_ORDERS_SCHEMA}, error_reason string",
    }
    _RECORD = "file_name string, layout string, data_lines bigint"

    def summary(self) -> DataFrame:
        """Return load counts and line counts by outcome per file loaded or in the last manifest."""
        loaded_df = self.loaded_files()
        manifest_df = read_table(self._spark, f"{self._path}/manifest").select(
            *loaded_df.columns
        )
        rejected_df = manifest_df.join(loaded_df, "file_name", "left_anti")
        load_counts_df = loaded_df.groupBy(*loaded_df.columns).agg(
            F.count("*").alias("times_loaded")
        )
        line_counts_df = _count_lines_by_file(
            {name: self.read(name) for name in self._tables}
        )
        all_files_df = load_counts_df.unionByName(rejected_df, allowMissingColumns=True)
        return all_files_df.join(line_counts_df, "file_name", "left").fillna(0)

    def _admit(self, lines_df: DataFrame) -> DataFrame:
        manifest_df = write_table(build_manifest(lines_df), f"{self._path}/manifest")
        return manifest_df.filter("loadable").select(*self._record.schema.names)

    def _store(
        self,
        new_files_df: DataFrame,
        lines_df: DataFrame,
        load_id: int,
        temp_folder: str,
    ) -> None:
        validated_df = materialize(validate_lines(lines_df), temp_folder)
        well_formed_df = validated_df.filter("problem IS NULL")
        outputs = {
            "orders": get_passed_rows(well_formed_df),
            "malformed_lines": validated_df.filter("problem IS NOT NULL"),
            "invalid_orders": get_failed_rows(well_formed_df),
        }
        writes = (
            partial(self._tables[name].add, df, load_id) for name, df in outputs.items()
        )
        run_concurrently(self._spark, *writes)

        line_counts_df = _count_lines_by_file(
            {name: self._tables[name].written_by(load_id) for name in outputs}
        )
        matches = F.expr("data_lines = malformed_lines + invalid_rows + stored_rows")
        reconciliation_df = new_files_df.join(
            line_counts_df, "file_name", "full"
        ).withColumn("matches", matches)
        require_matches(
            reconciliation_df,
            "the stored and quarantined rows are not the files' data lines",
        )


def _count_lines_by_file(tables: dict[str, DataFrame]) -> DataFrame:
    amounts = {
        name: F.col("amount") if name == "orders" else F.lit(0.0) for name in tables
    }
    lines_by_table = {
        name: df.select("file_name", amounts[name].alias("amount"))
        for name, df in tables.items()
    }
    return (
        union_with_label(lines_by_table, "place")
        .groupBy("file_name")
        .agg(
            F.count_if(F.col("place") == "malformed_lines").alias("malformed_lines"),
            F.count_if(F.col("place") == "invalid_orders").alias("invalid_rows"),
            F.count_if(F.col("place") == "orders").alias("stored_rows"),
            F.sum("amount").alias("stored_amount"),
        )
    )


def run_delivery_job(spark: SparkSession, path: str, output_path: str) -> DataFrame:
    """Validate and load the CSV files at `path`, identified by full path; return the `summary`."""
    table = CheckedDeliveryTable(spark, output_path)
    with temporary_folder(spark, "delivered-lines") as temp_folder:
        table.load(read_lines(spark, path, temp_folder))
    return table.summary()
