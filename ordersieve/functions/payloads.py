"""Serialize and deserialize order rows as JSON payloads."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ordersieve.schemas import PAYLOAD_SCHEMA, PAYLOAD_FIELDS

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Matches a field with an unquoted numeric value. A quote after a letter can only close a string.
_UNQUOTED_NUMBER_PATTERN = (
    r'("(?<=[a-z]")\s*+:\s*+)(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)'
)
# The common case from producers: all fields in schema order, each a string without escapes.
_SIMPLE_FIELDS_PATTERN = ", ?".join(
    rf'"{name}": ?"[^"\\\x00-\x1f]*"' for name in PAYLOAD_FIELDS
)
_SIMPLE_PAYLOAD_PATTERN = rf"\A\{{{_SIMPLE_FIELDS_PATTERN}\}}\z"


def serialize_field(name: str) -> Column:
    """Serialize a column as a string, replacing null with an empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def encode_payload(columns: Iterable[str]) -> Column:
    """Encode the given columns as a JSON object."""
    return F.to_json(F.struct(*(serialize_field(name).alias(name) for name in columns)))


def with_send_time(payload: Column) -> Column:
    """Add the current UTC time to an encoded payload as `event_sent_at` and return it as binary."""
    # Spark's built-in current-time functions are evaluated only once per query.
    now = F.reflect(F.lit("java.time.Instant"), F.lit("now")).cast("timestamp_ntz")
    sent_at = F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    json_prefix = F.rtrim(payload.cast("string"), F.lit("}"))
    timestamped = F.concat(
        json_prefix, F.lit(',"event_sent_at":"'), sent_at, F.lit('+00:00"}')
    )
    return timestamped.cast("binary")


def _parse_json_strict(text: Column) -> Column:
    """Parse `text` into `[payload, sentinel]`; the sentinel is missing unless it is one object.

    By default, `from_json` normalizes unquoted numbers (12.50 to 12.5) and ignores content after
    the first object. Numbers are therefore quoted first, and a sentinel is appended to detect
    trailing content. The sentinel holds the hash of the input, so the input cannot contain it.
    """
    quoted = F.regexp_replace(text, _UNQUOTED_NUMBER_PATTERN, '$1"$2"')
    json_array = F.concat(
        F.lit("["), quoted, F.lit(',{"order_id":"'), F.md5(text), F.lit('"}]')
    )
    return F.coalesce(
        F.from_json(json_array, ArrayType(PAYLOAD_SCHEMA), _STRICT_JSON_OPTIONS),
        F.array(),
    )


def with_payload(df: DataFrame, text: Column) -> DataFrame:
    """Parse `text` into a `payload` struct column, which is null unless `text` is one JSON object.

    As a fast path, simple payloads are split on quotes, so every fourth token is a value. This
    takes less than half the time of strict parsing.
    """
    parsed = F.col("_parsed")
    tokens = F.col("_pieces")
    values = (tokens[4 * i + 3].alias(name) for i, name in enumerate(PAYLOAD_FIELDS))
    has_sentinel = F.get(parsed, 1)["order_id"] == F.md5(text)
    payload = F.when(tokens.isNotNull(), F.struct(*values)).when(
        has_sentinel, parsed[0]
    )
    return (
        df.withColumn(
            "_parsed",
            F.when(~text.rlike(_SIMPLE_PAYLOAD_PATTERN), _parse_json_strict(text)),
        )
        .withColumn("_pieces", F.when(parsed.isNull(), F.split(text, '"')))
        .select(*df.columns, payload.alias("payload"))
    )
