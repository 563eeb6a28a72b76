"""Small input tables with frequent nulls, duplicates, ties, skewed keys and malformed values.

All values, including the corrupted text, are synthetic test data.
"""

import csv
import io
import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ordersieve.schemas import LEGACY_ORDER_COLUMNS, ORDER_COLUMNS
from ordersieve.sources.inputs import TABLE_SCHEMAS, input_path

EDGE_CASE_PROVINCES = (
    "",
    "  ",
    " North",
    "north",
    "No  rth",
    "No rth",
    "042",
    "2024-01-01",
    "n/a",
    "zone=7",
    "%41",
    "..",
    "_hidden",
    "[a-z]*{b}",
    "__HIVE_DEFAULT_PARTITION__",
    "Hu\u1ebf",
    "Hue\u0302\u0301",
    "\U0001f30d",
    "\uff2e",
    "two\nlines",
    "long " * 80,
)
_EDGE_CASE_CELLS = {
    "order_id": (None, 0, -5, 2**63 - 1, -(2**63)),
    "customer_id": (None, "", " ", "c01", " C01", "C001", "C1", "C99", "0"),
    "province": (None, *EDGE_CASE_PROVINCES),
    "amount": (
        *(
            None,
            "",
            " ",
            "0",
            "-5",
            "-0",
            " 7 ",
            "+75000",
            "48E3",
            "1e-3",
            "0.1",
            "199999.75",
        ),
        *(
            "1e999",
            "NaN",
            "Infinity",
            "1,200",
            "90k",
            "1d",
            "0x10",
            "1_000",
            "5\t",
            "\u0663",
        ),
    ),
    "status": (
        None,
        "",
        " paid ",
        "\tpaid",
        "paid\u00a0",
        "lost",
        'a "b", c\\',
        "x\r\ny",
        "#",
    ),
    "order_date": (
        *(
            None,
            "",
            "2024-02-29",
            "0001-01-01",
            "1582-10-10",
            "9999-12-31",
            "2025-01-01",
        ),
        *(
            "2023-02-29",
            "0000-01-01",
            "2024-3-7",
            " 2024-03-07",
            "2024-03-07T",
            "07/03/2024",
        ),
    ),
    "updated_at": (
        *(None, "", "soon", "2024-03-07", "2024-03-07 24:00:00", "2024-03-07 23:59:60"),
        *("2024-03-07T10:00:00", "2024-10-06 02:15:00", "2024-04-07 01:45:00"),
        *("0001-01-01 00:00:00", "1969-12-31 23:59:59", "9999-12-31 23:59:59"),
    ),
}
_EDGE_CASE_PAYLOADS = (
    *(
        None,
        "",
        "ping",
        "null",
        "7",
        "[]",
        "{}",
        '{"order_id": "1"',
        '{"order_id": "1"} x',
    ),
    *(
        '[{"order_id": "1"}]',
        '{"order_id": "1"},{}',
        "{'order_id': '1'}",
        '{"Amount": "5"}',
    ),
)


def _generate_order(rng: Random) -> dict:
    day = datetime(2024, 1, 31) + timedelta(
        days=rng.choice((0, 1, 5, 29, 244, 249, 320, 333))
    )
    updated_at = day + timedelta(
        seconds=rng.choice((0, 1, 600, 601, 86_399, 86_400, 86_401))
    )
    valid_order = {
        "order_id": 1 if rng.random() < 0.3 else rng.randrange(150),
        "customer_id": "C01" if rng.random() < 0.4 else f"C{rng.randrange(40):02d}",
        "province": rng.choice(("North", "North", "South")),
        "amount": rng.choice(
            ("200000", "200000.0", "2e5", "199000", "201000", "500000")
        ),
        "status": rng.choice(("paid", "PAID", "Pending", "cancelled")),
        "order_date": day.date().isoformat(),
        "updated_at": str(updated_at),
    }
    edge_case_columns = (name for name in valid_order if rng.random() < 0.15)
    return valid_order | {
        name: rng.choice(_EDGE_CASE_CELLS[name]) for name in edge_case_columns
    }


def _orders(rng: Random, count: int) -> list[dict]:
    rows = [_generate_order(rng) for _ in range(count)]
    return rows + rng.choices(rows, k=count // 5)


def _generate_customers(rng: Random) -> list[dict]:
    ids = [f"C{number:02d}" for number in range(35)]
    return [
        {
            "customer_id": customer_id,
            "customer_name": rng.choice(
                (None, "", " Ann ", 'Bo, "B"', "\u00c9va", "x\ny")
            ),
            "customer_type": rng.choice((None, "", "Individual", "Business")),
        }
        for customer_id in (
            *ids,
            *rng.choices(ids, k=20),
            None,
            "",
            "C001",
            "never orders",
        )
    ]


def _generate_payload(rng: Random, row: dict) -> str | None:
    fields = {name: "" if value is None else str(value) for name, value in row.items()}
    fields["event_sent_at"] = f"2024-12-01T00:00:{rng.randrange(60):02d}+00:00"
    variants = (
        rng.choice(_EDGE_CASE_PAYLOADS),
        json.dumps(fields, indent=1, sort_keys=True),
        json.dumps(row | {"amount": 200000, "extra": {"order_id": [1]}}),
    )
    default_payload = json.dumps(fields, ensure_ascii=False)
    return rng.choice(variants) if rng.random() < 0.3 else default_payload


def _generate_messages(rng: Random, orders: list[dict]) -> list[dict]:
    offsets, messages = {0: 5, 1: 2**40, 7: 0}, []
    for index, row in enumerate(orders):
        partition = rng.choice((0, 0, 1, 7))
        offsets[partition] += rng.choice((1, 1, 1, 1, 2, 1_000_000))
        delay = timedelta(
            milliseconds=rng.choice((0, 0, 1, 60_000, 86_400_001, 3_000_000_000))
        )
        payload = _generate_payload(rng, row)
        messages.append(
            {
                "msg_key": rng.choice((None, b"", str(row["order_id"]).encode())),
                "msg_value": payload and payload.encode(),
                "topic_name": "orders",
                "kafka_partition": partition,
                "kafka_offset": offsets[partition],
                "kafka_timestamp": datetime(2024, 10, 6, 2)
                + timedelta(days=index // 4)
                - delay,
                "timestamp_type": 0,
            }
        )
    return rng.sample(messages, len(messages))


def _format_csv_line(values: list, quoting: int) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(values)
    return buffer.getvalue().removesuffix("\r\n").replace("\n", " ")


def _generate_file_lines(rng: Random) -> list[dict]:
    headers = {
        "current.csv": ORDER_COLUMNS,
        "windows.csv": ORDER_COLUMNS,
        "quoted.csv": ORDER_COLUMNS[::-1],
        "legacy.csv": LEGACY_ORDER_COLUMNS,
        "twice.csv": (*ORDER_COLUMNS, "amount"),
        "": ("Order_ID", " amount"),
    }
    files = {
        "header only.csv": [",".join(ORDER_COLUMNS)],
        "blank header.csv": ["", "1"],
    }
    for name, header in headers.items():
        quoting = csv.QUOTE_ALL if name == "quoted.csv" else csv.QUOTE_MINIMAL
        header_line = _format_csv_line(header, quoting)
        body = [
            _format_csv_line([row.get(c) for c in header], quoting)
            for row in _orders(rng, 25)
        ]
        body += [
            header_line,
            "",
            "  ",
            "\t",
            ",,,,,,",
            "1,C01",
            f"{body[0]},more",
            "x,C01,North,5,,,",
        ]
        files[name] = [header_line, *rng.sample(body, len(body))]
    files["windows.csv"] = [f"{line}\r" for line in files["windows.csv"]]
    files["windows.csv"][0] = f"\ufeff{files['windows.csv'][0]}"
    files["current.csv"].append('9,C01,North,5,paid,2024-01-01,cut "off')
    lines = [
        {"file_name": name, "line_no": 3 * index - 4, "line_text": text}
        for name, texts in files.items()
        for index, text in enumerate(texts)
    ]
    return rng.sample(lines, len(lines))


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    feed = _orders(rng, 400)
    archive = _orders(rng, 80)
    return {
        "order_feed": feed,
        "order_delta": _orders(rng, 80) + rng.choices(feed, k=20),
        "order_archive": archive,
        "order_archive_copy": archive[10:] + archive[-3:] + _orders(rng, 5),
        "new_orders": [
            row | {"amount": rng.choice((None, 0, 250_000))} for row in _orders(rng, 15)
        ],
        "customer_feed": _generate_customers(rng),
        "order_topic": _generate_messages(rng, feed[150:] + _orders(rng, 20)),
        "order_file_lines": _generate_file_lines(rng),
    }


def write(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables as Parquet; any missing from `tables` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, input_path(str(data_dir), name))
    return str(data_dir)
