"""Shared DuckDB SQL fragments used to build the queries' `*_SQL` statements."""

from ordersieve.schemas import (
    CUSTOMER_COLUMNS,
    LEGACY_ORDER_COLUMNS,
    ORDER_COLUMNS,
    PAYLOAD_FIELDS,
)


def parse_double(expr: str) -> str:
    """Return SQL that parses `expr` as a finite double, or null if invalid."""
    return f"""CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)? *')
        AND isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"""


def parse_bigint(expr: str) -> str:
    """Return SQL that parses `expr` as a 64-bit integer, or null if invalid."""
    return f"""CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *')
        THEN try_cast({expr} AS BIGINT) END"""


def parse_date(expr: str) -> str:
    """Return SQL that parses `expr` as a date, or null if the string doesn't round-trip."""
    return f"""CASE WHEN length({expr}) = 10 AND try_cast({expr} AS DATE)::VARCHAR = {expr}
        THEN try_cast({expr} AS DATE) END"""


def parse_timestamp(expr: str) -> str:
    """Return SQL that parses `expr` as a timestamp, or null if the string doesn't round-trip."""
    return f"""CASE WHEN length({expr}) = 19 AND try_cast({expr} AS TIMESTAMP)::VARCHAR = {expr}
        THEN try_cast({expr} AS TIMESTAMP) END"""


def nullify_empty(table: str, columns: tuple[str, ...] = ORDER_COLUMNS) -> str:
    """Return a subquery that selects `columns`, replacing empty strings with null."""
    exprs = (
        name if name == "order_id" else f"nullif({name}, '') AS {name}"
        for name in columns
    )
    return f"(SELECT {', '.join(exprs)} FROM {table})"


def cast_order_columns(relation: str) -> str:
    """Return a subquery with parsed amount and status, their raw values and validation flags."""
    return f"""(
    SELECT *, coalesce(amount > 0, false) AS amount_ok, order_day IS NOT NULL AS date_ok,
           coalesce(trim(province, ' ') <> '', false) AS province_ok
    FROM (SELECT * REPLACE ({parse_double("amount")} AS amount, upper(trim(status, ' ')) AS status),
                 amount AS raw_amount, status AS raw_status,
                 {parse_date("order_date")} AS order_day
          FROM {relation}))"""


def with_update_timestamp(relation: str) -> str:
    """Return a subquery that adds `updated_at_ts`, parsed from `updated_at`."""
    return (
        f"(SELECT *, {parse_timestamp('updated_at')} AS updated_at_ts FROM {relation})"
    )


def latest_per_key(relation: str, per: str = "order_id") -> str:
    """Return a subquery that deduplicates typed rows, keeping the latest for each `per` key."""
    return f"""(SELECT * FROM {relation} QUALIFY row_number() OVER (
        PARTITION BY {per}
        ORDER BY updated_at_ts DESC, customer_id DESC, province DESC, raw_amount DESC,
                 raw_status DESC, order_date DESC, updated_at DESC) = 1)"""


def error_reasons(**conditions: str) -> str:
    """Return SQL for the comma-separated error codes of the conditions that are false."""
    cases = (
        f"CASE WHEN NOT ({expr}) THEN '{code}' END" for code, expr in conditions.items()
    )
    return f"concat_ws(',', {', '.join(cases)})"


LEGACY = ", ".join(LEGACY_ORDER_COLUMNS)
CURRENT = f"{LEGACY}, updated_at"
VALID = "amount_ok AND date_ok AND province_ok"
LEVEL = "CASE WHEN amount >= 500000 THEN 'HIGH' WHEN amount >= 200000 THEN 'MEDIUM' ELSE 'LOW' END"
STATE = "if(status IN ('PAID', 'PENDING', 'CANCELLED'), status, 'OTHER')"
MEASURES = """count(*) AS total_orders, count(DISTINCT customer_id) AS total_customers,
    sum(amount) AS total_amount, avg(amount) AS avg_amount,
    count(*) FILTER (status = 'PAID') AS success_orders,
    count(*) FILTER (status = 'CANCELLED') AS failed_orders"""

FEED = cast_order_columns(with_update_timestamp(nullify_empty("order_feed")))
DELTA = cast_order_columns(with_update_timestamp(nullify_empty("order_delta")))
ARCHIVE = cast_order_columns(nullify_empty("order_archive", LEGACY_ORDER_COLUMNS))
CUSTOMER_ROWS = nullify_empty("customer_feed", CUSTOMER_COLUMNS)
CUSTOMERS = f"""(
    SELECT *, true AS listed FROM {CUSTOMER_ROWS} WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY customer_name, customer_type) = 1)"""
CUSTOMER_OK = "customer_id IS NULL OR listed IS NOT NULL"


def validate_report_rows(relation: str) -> str:
    """Return a subquery adding customer details, order level and report errors to typed rows."""
    error_expr = error_reasons(
        INVALID_AMOUNT="amount_ok",
        INVALID_DATE="date_ok",
        CUSTOMER_NOT_FOUND=CUSTOMER_OK,
    )
    return f"""(SELECT *, {error_expr} AS error_reason, {LEVEL} AS order_level
        FROM {relation} LEFT JOIN {CUSTOMERS} USING (customer_id))"""


LATEST = latest_per_key(FEED)
MERGED = latest_per_key(f"(SELECT * FROM {FEED} UNION ALL SELECT * FROM {DELTA})")
VALIDATED = validate_report_rows(LATEST)
ACCEPTED = f"(SELECT * FROM {VALIDATED} WHERE error_reason = '')"

_FIELDS = ", ".join(f"(payload ->> '$.{name}') AS {name}" for name in PAYLOAD_FIELDS)
_DECODED = f"""(
    SELECT * REPLACE ({parse_bigint("order_id")} AS order_id),
           coalesce({", ".join(PAYLOAD_FIELDS)}) IS NULL AS no_fields
    FROM (SELECT *, {_FIELDS}
          FROM (SELECT *, CASE WHEN json_valid(raw_value) THEN raw_value END AS payload
                FROM (SELECT *, decode(msg_value) AS raw_value FROM order_topic))))"""
_MESSAGE_REASONS = error_reasons(
    INVALID_ORDER_ID="order_id IS NOT NULL",
    INVALID_AMOUNT="amount_ok",
    INVALID_DATE="date_ok",
    MISSING_PROVINCE="province_ok",
)
MESSAGES = f"(SELECT *, {_MESSAGE_REASONS} AS error_reason FROM {cast_order_columns(with_update_timestamp(_DECODED))})"
VALID_MESSAGES = f"(SELECT * FROM {MESSAGES} WHERE error_reason = '')"
