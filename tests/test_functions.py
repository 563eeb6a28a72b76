"""Unit tests for column expressions. All malformed values and payloads are synthetic."""

import csv
import json
import math
from datetime import date, datetime
from random import Random

import pytest
from pyspark.sql import functions as F

from ordersieve.functions import cells, csv_cells
from ordersieve.functions.bands import bucket_by_lower_bound, bucket_by_upper_bound
from ordersieve.functions.money import stable_sum
from ordersieve.functions.payloads import encode_payload, with_payload, with_send_time
from ordersieve.schemas import PAYLOAD_FIELDS
from ordersieve.sources.inputs import inline_rows
from tests.samples import evaluate

CELL = "cell"


def assert_evaluates_to(spark, expression, expected: dict) -> None:
    assert dict(zip(expected, evaluate(spark, expression, list(expected)))) == expected


def decode(spark, *texts: str | None) -> list[dict | None]:
    df = inline_rows(spark, [(text,) for text in texts], "text string")
    payloads = (row.payload for row in with_payload(df, F.col("text")).collect())
    return [payload and payload.asDict() for payload in payloads]


def test_number_accepts_only_finite_ascii_decimals(spark):
    valid = {
        "310000.0": 310000,
        "+75000": 75000,
        "48E3": 48000,
        " -1.5e-1 ": -0.15,
        "007": 7,
    }
    invalid = (
        None,
        "",
        " ",
        "1,200",
        "90k",
        "NaN",
        "inf",
        "1e999",
        "1d",
        "0x1p3",
        "5\n",
        "\t5",
    )
    assert_evaluates_to(
        spark, cells.number(CELL), valid | dict.fromkeys((*invalid, "\u0663"))
    )


def test_parse_integer_accepts_only_64_bit_integers(spark):
    valid = {"0042": 42, " +7 ": 7, str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63)}
    invalid = (None, "", "42.0", "4e2", "4 2", "-", "7\t", str(2**63))
    assert_evaluates_to(
        spark, cells.parse_integer(CELL), valid | dict.fromkeys(invalid)
    )


def test_date_parsing_accepts_only_valid_iso_dates(spark):
    def try_make_date(year: int, month: int, day: int) -> date | None:
        try:
            return date(year, month, day)
        except ValueError:
            return None

    dates = {
        f"{year:04d}-{month:02d}-{day:02d}": try_make_date(year, month, day)
        for year in (0, 1, 1582, 1900, 2000, 2023, 2024, 9999)
        for month in range(14)
        for day in (0, 1, 10, 28, 29, 30, 31, 32)
    }
    malformed = (
        None,
        "",
        "2024-3-7",
        " 2024-03-07",
        "2024-03-07\n",
        "05/01/2024",
        "2024-01- 9",
    )
    assert_evaluates_to(spark, cells.real_date(CELL), dates | dict.fromkeys(malformed))


def test_timestamp_parsing_is_strict_and_ignores_session_time_zone(strained_spark):
    dst_gap_time = datetime(2024, 10, 6, 2, 15)
    valid = {str(ts): ts for ts in (dst_gap_time, datetime(2024, 2, 29, 23, 59))}
    time_suffixes = (
        "",
        " 24:00:00",
        " 23:59:60",
        "T10:00:00",
        " 10:00",
        " 10:00:00.5",
        " 10:00:00Z",
    )
    invalid = dict.fromkeys(f"2024-03-07{suffix}" for suffix in time_suffixes)
    assert_evaluates_to(strained_spark, cells.readable_time(CELL), valid | invalid)


def test_trims_only_ascii_spaces(spark):
    assert_evaluates_to(
        spark,
        cells.normalize_upper(CELL),
        {" PaId ": "PAID", "\tpaid": "\tPAID", None: None},
    )
    blank_cases = {None: True, "": True, "  ": True, "\t": False, "\u00a0": False}
    assert_evaluates_to(spark, cells.is_blank(CELL), blank_cases)


def test_case_conversion_is_unicode_aware_and_comparison_is_binary(spark):
    texts = [
        "pa\u00efd",
        "pai\u0308d",
        "Stra\u00dfe",
        "I\u0130\u0131",
        "\u03a3\u0391\u03a3",
    ]
    assert evaluate(spark, cells.normalize_upper(CELL), texts) == [
        text.upper() for text in texts
    ]
    assert evaluate(spark, cells.normalize_lower(CELL), texts) == [
        text.lower() for text in texts
    ]
    assert evaluate(
        spark, cells.normalize_upper(CELL) == texts[0].upper(), texts[:2]
    ) == [True, False]


def test_shape_masks_only_ascii_letters_and_digits(spark):
    assert_evaluates_to(
        spark,
        cells.shape(F.col(CELL)),
        {"05/Jan 24": "99/aaa 99", "\u00e99": "\u00e99"},
    )


def test_bucket_bounds_are_inclusive(spark):
    value = F.col(CELL).cast("double")
    level_bucket = bucket_by_lower_bound(value, {"MEDIUM": 2, "HIGH": 5}, "LOW")
    assert_evaluates_to(
        spark, level_bucket, {"1.99": "LOW", "2": "MEDIUM", "5": "HIGH", None: "LOW"}
    )
    age_bucket = bucket_by_upper_bound(value, {"MONTH": 30, "WEEK": 7}, "OLDER")
    assert_evaluates_to(
        spark, age_bucket, {"7": "WEEK", "8": "MONTH", "30": "MONTH", "31": "OLDER"}
    )


def test_split_csv_line_matches_csv_module(spark):
    rng = Random(1)

    def generate_csv_field() -> str:
        text = "".join(rng.choices('ab ,"\\\u00e9', k=rng.randrange(5)))
        quoted = '"' + text.replace('"', '""') + '"'
        return quoted if set(text) & set(',"') or rng.random() < 0.3 else text

    lines = [
        ",".join(generate_csv_field() for _ in range(rng.randint(2, 8)))
        for _ in range(500)
    ]
    assert evaluate(spark, csv_cells.split_csv_line(F.col(CELL)), lines) == list(
        csv.reader(lines)
    )


def test_split_csv_line_handles_very_long_quoted_field(spark):
    note = 'a "note", ' * 20_000
    line = '1,"' + note.replace('"', '""') + '",x'
    assert evaluate(spark, csv_cells.split_csv_line(F.col(CELL)), [line]) == [
        ["1", note, "x"]
    ]


def test_stable_sum_is_independent_of_partitioning(spark):
    rng = Random(2)
    amounts = [round(rng.uniform(-1e6, 1e9), 2) for _ in range(5_000)]
    df = inline_rows(spark, [(amount,) for amount in amounts], "amount double")
    totals = {
        df.repartition(n).agg(stable_sum(F.col("amount"))).first()[0] for n in (1, 3, 7)
    }
    assert list(totals) == [pytest.approx(math.fsum(amounts), rel=1e-15)]


@pytest.mark.parametrize(
    "amounts", [[], [None], [1e-9, 2e-9], [1e300, 1e300], [1e15, 0.25]]
)
def test_stable_sum_handles_empty_null_and_extreme_amounts(spark, amounts):
    df = inline_rows(spark, [(amount,) for amount in amounts], "amount double")
    assert df.agg(stable_sum(F.col("amount"))).first()[0] == sum(filter(None, amounts))


def test_payload_parsing_is_independent_of_json_formatting(spark):
    rng = Random(3)
    alphabets = ("ab1 :,{}", 'ab"\\\n\u00e9\U0001f30d: 1')
    payloads = [
        {
            name: "".join(rng.choices(alphabet, k=rng.randrange(8)))
            for name in PAYLOAD_FIELDS
        }
        for alphabet in alphabets * 40
    ]
    pretty_sorted = {"indent": 1, "sort_keys": True}
    for options in (
        {},
        {"separators": (",", ":")},
        {"ensure_ascii": False},
        pretty_sorted,
    ):
        assert (
            decode(spark, *(json.dumps(payload, **options) for payload in payloads))
            == payloads
        )


def test_unquoted_numbers_preserve_original_text(spark):
    text = '{"order_id": 7, "amount":12.50, "province" : -1E3, "status": "a\\": 1.10", "x": [1.0]}'
    actual = {name: value for name, value in decode(spark, text)[0].items() if value}
    assert actual == {
        "order_id": "7",
        "amount": "12.50",
        "province": "-1E3",
        "status": 'a": 1.10',
    }


def test_payload_is_null_unless_input_is_single_json_object(spark):
    valid = json.dumps(dict.fromkeys(PAYLOAD_FIELDS, "x"))
    malformed = (
        valid[:-1],
        f"{valid} x",
        f"{valid},{valid}",
        f"[{valid}]",
        valid.replace("x", "\t"),
    )
    other_invalid = (
        None,
        "",
        "ping",
        "7",
        "null",
        "[]",
        "{'order_id': '1'}",
        '{"amount": NaN}',
    )
    texts = (*malformed, *other_invalid, '{"order_id": 007}', f"{valid},null]")
    assert dict(zip(texts, decode(spark, *texts))) == dict.fromkeys(texts)


def test_serializes_nulls_as_empty_strings(spark):
    texts = evaluate(spark, with_send_time(encode_payload([CELL])), [None, ' "a" }'])
    assert [json.loads(text)[CELL] for text in texts] == ["", ' "a" }']
