"""Parsing and validation of delivered CSV files, given as rows of (file_name, line_no, line_text).

A file's lowest line_no is its header, and its other non-blank lines are data lines. Headers are
joined to the lines, so no step has to process a whole file in one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersieve.functions.cells import is_blank, number, parse_integer
from ordersieve.functions.csv_cells import (
    get_field_at,
    has_broken_quotes,
    clean_header_line,
    strip_carriage_return,
    find_column_index,
    split_csv_line,
)
from ordersieve.operators.barrier import add_pushdown_barrier
from ordersieve.operators.lookup import lookup_join
from ordersieve.operators.validation import filter_by_rules, validate
from ordersieve.plans import rules
from ordersieve.plans.orders import cast_order_columns
from ordersieve.schemas import LEGACY_ORDER_COLUMNS, ORDER_COLUMNS
from ordersieve.sources.scratch import materialize


def _detect_layout(header: Column) -> Column:
    return (
        F.when(header == F.lit(list(ORDER_COLUMNS)), "CURRENT")
        .when(header == F.lit(list(LEGACY_ORDER_COLUMNS)), "LEGACY")
        .when(F.sort_array(header) == F.lit(sorted(ORDER_COLUMNS)), "REORDERED")
        .otherwise("UNKNOWN")
    )


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header line number, fields, layout and the index of each order column."""
    first_lines = lines.groupBy("file_name").agg(
        F.min("line_no").alias("header_no"),
        F.min_by("line_text", "line_no").alias("text"),
    )
    header = F.col("header")
    return first_lines.withColumn(
        "header", split_csv_line(clean_header_line(F.col("text")))
    ).select(
        "file_name",
        "header_no",
        header,
        F.size(header).alias("width"),
        _detect_layout(header).alias("layout"),
        *(
            find_column_index(header, name).alias(f"{name}_at")
            for name in ORDER_COLUMNS
        ),
    )


def _with_headers(lines: DataFrame, *header_cols: str) -> DataFrame:
    """Add each line's cleaned content and its file's `header_cols` from `parse_file_headers`."""
    headers = materialize(
        parse_file_headers(lines).select("file_name", "header_no", *header_cols)
    )
    joined = lookup_join(lines, headers, ["file_name"])
    return joined.withColumn(
        "content", strip_carriage_return(F.col("line_text"))
    ).withColumns(
        {
            "after_header": F.col("line_no") > F.col("header_no"),
            "blank": is_blank("content"),
        }
    )


def _parse_data_lines(lines: DataFrame, *header_cols: str) -> DataFrame:
    data_lines = _with_headers(lines, *header_cols).filter("after_header AND NOT blank")
    return add_pushdown_barrier(
        data_lines.withColumn("cells", split_csv_line(F.col("content"))), "cells"
    )


def _map_columns_by_name(lines: DataFrame, *header_cols: str) -> DataFrame:
    index_cols = {name: f"{name}_at" for name in ORDER_COLUMNS}
    fields = {
        name: get_field_at("cells", F.col(index_col))
        for name, index_col in index_cols.items()
    }
    return _parse_data_lines(lines, *index_cols.values(), *header_cols).withColumns(
        fields
    )


def scan_by_position(lines: DataFrame) -> DataFrame:
    """Parse data lines using the declared column order and types, ignoring the header."""
    fields = {
        name: get_field_at("cells", index) for index, name in enumerate(ORDER_COLUMNS)
    }
    numeric_fields = {"order_id": parse_integer("order_id"), "amount": number("amount")}
    parsed = _parse_data_lines(lines).withColumns(fields).withColumns(numeric_fields)
    return parsed.select("file_name", *ORDER_COLUMNS)


def scan_by_header(lines: DataFrame) -> DataFrame:
    """Parse data lines into string columns, mapped by name using each file's header."""
    return _map_columns_by_name(lines).select("file_name", "line_no", *ORDER_COLUMNS)


def valid_lines(lines: DataFrame) -> DataFrame:
    """Return typed data lines, mapped by name, that are correctly quoted and pass quality rules."""
    well_quoted = _map_columns_by_name(lines).filter(
        ~has_broken_quotes(F.col("content"))
    )
    parsed = cast_order_columns(well_quoted).withColumn(
        "order_id", parse_integer("order_id")
    )
    return filter_by_rules(parsed, rules.QUALITY_RULES).select(
        "file_name", "line_no", *ORDER_COLUMNS
    )


def _with_parse_errors(lines: DataFrame) -> DataFrame:
    fields = F.col("cells")
    header_width = F.col("width")
    parse_error = (
        F.when(has_broken_quotes(F.col("content")), "BROKEN_QUOTES")
        .when(fields == F.col("header"), "REPEATED_HEADER")
        .when(F.size(fields) < header_width, "TOO_FEW_CELLS")
        .when(F.size(fields) > header_width, "TOO_MANY_CELLS")
        .when(
            F.isnotnull("order_id") & parse_integer("order_id").isNull(), "BAD_ORDER_ID"
        )
        .when(F.isnotnull("amount") & number("amount").isNull(), "BAD_AMOUNT")
    )
    return _map_columns_by_name(lines, "header", "width").withColumn(
        "problem", parse_error
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return data lines that don't match their file's layout or types, with their first error."""
    return (
        _with_parse_errors(lines)
        .filter("problem IS NOT NULL")
        .select(*lines.columns, "problem")
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return all typed data lines with `error_reason`, plus `problem` and raw text if malformed."""
    parsed = cast_order_columns(_with_parse_errors(lines)).withColumn(
        "order_id", parse_integer("order_id")
    )
    malformed_text = F.when(F.isnotnull("problem"), F.col("line_text")).alias(
        "line_text"
    )
    validated = validate(parsed, rules.QUALITY_RULES)
    return validated.select(
        "file_name",
        "line_no",
        *ORDER_COLUMNS,
        "error_reason",
        "problem",
        malformed_text,
    )


def build_manifest(lines: DataFrame) -> DataFrame:
    """Report each file's layout, its data, blank and ragged line counts, and if it is loadable."""
    content = F.col("content")
    is_data_line = F.expr("after_header AND NOT blank")
    is_ragged = has_broken_quotes(content) | (
        F.size(split_csv_line(content)) != F.col("width")
    )
    counts = (
        _with_headers(lines, "layout", "width")
        .groupBy("file_name", "layout")
        .agg(
            F.count_if(is_data_line).alias("data_lines"),
            F.count_if(F.expr("after_header AND blank")).alias("blank_lines"),
            F.count_if(is_data_line & is_ragged).alias("ragged_lines"),
        )
    )
    is_loadable = F.col("layout").isin("CURRENT", "LEGACY") & (F.col("data_lines") > 0)
    return counts.withColumn("loadable", is_loadable)
