"""Test bin packing plans against known bounds, and packed sequences against tokenizer output."""

import math
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ordersieve.llm import queries
from ordersieve.llm.cutting_stock import Knapsack, pack_histogram, solve_relaxation
from ordersieve.llm.packing import (
    Encoder,
    pack_sequences,
    assemble_sequences,
    tokenize_and_chunk,
)
from ordersieve.sources.inputs import inline_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_row_counts, generate_words, table

demands = st.integers(1, 10**9) | st.integers(1, 5)
histograms = st.dictionaries(st.integers(1, 24), demands, max_size=8)


def count_packed_items(bins):
    item_counts = Counter()
    for configuration, n_bins in bins.items():
        item_counts.update({length: count * n_bins for length, count in configuration})
    return item_counts


def expected_pieces(rows, tokenizer_name, capacity):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path(tokenizer_name))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def count_filled_sequences(rows, capacity):
    lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert max(lengths.values()) <= capacity and sorted(lengths) == list(
        range(len(lengths))
    )
    return len(lengths)


@settings(deadline=None, database=None)
@given(histograms)
def test_knapsack_is_optimal_for_every_capacity(prices):
    knapsack, best = Knapsack(prices, 24), [0]
    for capacity in range(1, 25):
        best.append(
            max(
                (best[capacity - n] + p for n, p in prices.items() if n <= capacity),
                default=0,
            )
        )
        solution = list(knapsack.filling(capacity))
        assert (
            sum(solution) <= capacity
            and sum(map(prices.get, solution)) == best[capacity]
        )


@settings(deadline=None, database=None, max_examples=40)
@given(histograms)
def test_plan_packs_each_item_exactly_once(histogram):
    relaxed_counts = count_packed_items(solve_relaxation(histogram, 24))
    assert all(
        relaxed_counts[length] >= count * (1 - 1e-6)
        for length, count in histogram.items()
    )
    plan = pack_histogram(histogram, 24)
    assert count_packed_items(plan) == histogram
    assert all(sum(length * count for length, count in bin_) <= 24 for bin_ in plan)


def test_linear_program_outperforms_best_fit_decreasing():
    # Classic worst case: best-fit decreasing needs 11 million bins where 9 million suffice.
    histogram = {510: 6_000_000, 270: 6_000_000, 260: 6_000_000, 220: 12_000_000}
    assert pack_histogram(histogram, 1000).total() < 9_100_000


def test_packing_is_near_optimal_for_typical_lengths():
    rng = random.Random(0)
    lengths = [int(rng.lognormvariate(4.5, 1)) % 512 + 1 for _ in range(50_000)]
    assert (
        pack_histogram(Counter(lengths), 512).total()
        <= math.ceil(sum(lengths) / 512) * 1.001
    )


def test_encoding_by_word_equals_encoding_whole_texts():
    rng = random.Random(1)
    characters = "absS~'.,=|<1  \t\n\0\x1c\x85\xa0\u0301\u0338\u03a3\u0130\u201d"
    parts = [*characters, "<|endoftext|>", "'ll"]
    encoder = Encoder(
        Path(queries.get_tokenizer_path(queries.TRAINING_TOKENIZER)).read_text()
    )
    for _ in range(3):
        texts = pa.array(
            "".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(3_000)
        )
        np.testing.assert_equal(encoder.by_word(texts), encoder.whole(texts))


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_documents_round_trip_through_packing(spark, name, by_word):
    mixed_text = "It's é ́x ΟΔΟΣ 12,5 <|endoftext|>a"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, mixed_text),
        (None, mixed_text),
        (20, "a " * 15),
        (21, "a " * 16),
    ]
    rows.append((22, " ".join(generate_words(1, 20_000))))
    tokenizer_path = queries.get_tokenizer_path(name)
    chunks_df = tokenize_and_chunk(
        table(spark, rows), tokenizer_path, end_id=1, capacity=16, by_word=by_word
    )
    packed_df = pack_sequences(chunks_df, capacity=16)
    assert collect_row_counts(packed_df, *chunks_df.columns) == Counter(
        expected_pieces(rows, name, 16)
    )

    packed_rows = packed_df.collect()
    ids = {row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()}
    assert count_filled_sequences(packed_rows, 16) == len(ids)
    assert all(
        ids[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_rows
    )


def test_packs_full_dataset_into_minimum_number_of_sequences(spark, small_tables):
    rows = (
        queries.read_table(spark, small_tables, "documents")
        .select("doc_id", "text")
        .collect()
    )
    chunks = expected_pieces(rows, queries.TRAINING_TOKENIZER, 4096)
    packed_rows = queries.sequence_packing(spark, small_tables).collect()
    assert Counter(row[:5] for row in packed_rows) == Counter(
        (*c[:4], zlib.crc32(c[4])) for c in chunks
    )
    assert count_filled_sequences(packed_rows, 4096) == math.ceil(
        sum(row.length for row in packed_rows) / 4096
    )


def test_packs_any_dataframe_with_length_column(spark):
    schema = "length int, number string, rank string, offset string"
    packed_df = pack_sequences(
        inline_rows(spark, [(2, "n", "r", "o")] * 4, schema), capacity=4
    )
    assert collect_row_counts(packed_df, "number", "rank", "offset") == {
        ("n", "r", 0): 2,
        ("n", "r", 2): 2,
    }
    with pytest.raises(ValueError, match="from 1 to 4"):
        pack_sequences(
            inline_rows(spark, [(None, "", "", ""), (5, "", "", "")], schema),
            capacity=4,
        )


def test_empty_table(spark):
    assert (
        pack_sequences(queries.build_training_chunks(table(spark, []))).collect() == []
    )
