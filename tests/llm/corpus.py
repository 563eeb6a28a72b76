"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersieve.sources.inputs import inline_rows

DOCUMENT_SCHEMA = "doc_id long, text string"
# Column names that the operators also use, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row row_key rows block node payload seeds number slice rank length score kept component "
    "n_words removed address allows rule digest shard dims original a.b"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "a\0b",
    " wide space \x1c",
    "\U0001f600 İß",
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def generate_words(seed: int, count: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def apply_random_edits(words: list[str], seed: int, n_edits: int) -> str:
    edited_words = list(words)
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        edited_words[position] = f"edit{seed}x{position}"
    return " ".join(edited_words)


def table(spark: SparkSession, rows, schema: str = DOCUMENT_SCHEMA) -> DataFrame:
    """Create a three-partition DataFrame with extra columns to test for name collisions."""
    extra_columns = [F.lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMNS]
    return (
        inline_rows(spark, list(rows), schema)
        .repartition(3)
        .select("*", *extra_columns)
    )


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def assert_extra_columns_preserved(result: DataFrame, *overwritten: str) -> None:
    row = result.first().asDict()
    assert len(row) == len(result.columns)
    assert all(
        row[name] == f"own {name}"
        for name in CONFLICTING_COLUMNS
        if name not in overwritten
    )
