"""Parse CSV lines with a variable number of fields.

`from_csv` requires the field count up front, but that count is one of the things that delivery
validation has to check.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordersieve.functions.cells import empty_as_null

_CSV_FIELD_PATTERN = r'((?:"[^"]*+")*+[^,]*+),'
_QUOTED_FIELD_PATTERN = r'(?s)\A"(.*)"\z'


def _unquote(cell: Column) -> Column:
    unquoted = F.replace(
        F.regexp_replace(cell, _QUOTED_FIELD_PATTERN, "$1"), F.lit('""'), F.lit('"')
    )
    return F.when(cell.startswith('"'), unquoted).otherwise(cell)


def strip_carriage_return(line: Column) -> Column:
    """Strip the trailing carriage return left by a CRLF line ending."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def clean_header_line(line: Column) -> Column:
    """Strip the trailing carriage return and the byte-order mark from a header line."""
    return F.regexp_replace(strip_carriage_return(line), r"\A\uFEFF", "")


def split_csv_line(line: Column) -> Column:
    """Split a line into an array of unquoted fields. Empty fields become empty strings."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CSV_FIELD_PATTERN), 1
    )
    plain_fields = F.split(line, ",")
    return F.when(line.contains('"'), F.transform(quoted_fields, _unquote)).otherwise(
        plain_fields
    )


def get_field_at(fields_col: str, index: Column | int) -> Column:
    """Return the field at a zero-based index, or null if it is empty or out of range."""
    return empty_as_null(F.get(fields_col, index))


def find_column_index(header: Column, name: str) -> Column:
    """Return the zero-based index of the last occurrence of `name` in `header`, or null if none."""
    reverse_position = F.array_position(F.reverse(header), name)
    return F.when(reverse_position > 0, F.size(header) - reverse_position).cast("int")


def has_broken_quotes(line: Column) -> Column:
    """Check whether a line has an odd number of double quotes."""
    return (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))) % 2 == 1
