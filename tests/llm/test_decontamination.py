"""Test greedy string tiling and benchmark leak detection against brute-force references."""

import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ordersieve.llm import queries
from ordersieve.llm.decontamination import (
    build_contamination_report,
    drop_contaminated,
    find_leaks,
)
from ordersieve.llm.tiling import IndexedText, greedy_string_tiling
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    collect_row_counts,
    generate_words,
    table,
)

ITEM_SCHEMA = "item_id long, text string"


def compute_reference_tiles(pattern, text, min_length):
    pattern, text, tiles = list(pattern), list(text), []

    def match_at(p, t):
        length = 0
        while (
            pattern[p + length : p + length + 1]
            == text[t + length : t + length + 1]
            != []
        ):
            length += 1
        return -length, p, t

    while True:
        matches = (
            match_at(p, t) for p in range(len(pattern)) for t in range(len(text))
        )
        neg_len, p, t = min(matches, default=(0, 0, 0))
        if -neg_len < min_length:
            return tiles
        tiles.append((p, t, -neg_len))
        pattern[p : p - neg_len], text[t : t - neg_len] = [None] * -neg_len, [
            ...
        ] * -neg_len


@settings(deadline=None, database=None, max_examples=300)
@given(*[st.lists(st.integers(1, 3), max_size=30)] * 2, st.integers(1, 4))
def test_greedy_string_tiling_matches_reference(pattern, text, min_length):
    tiles = greedy_string_tiling(
        np.array(pattern, np.uint64), np.array(text, np.uint64), min_length
    )
    assert tiles == compute_reference_tiles(pattern, text, min_length)


def test_handles_reordered_reformatted_and_edge_case_documents(spark):
    item = generate_words(1, 30)
    items = [(1, " ".join(item))] * 2 + [
        (2, None),
        (3, "too short"),
        (None, "a b c d e f"),
    ]
    reordered = [*item[20:], "and", *item[:8], "or", *item[8:20]]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, " ".join(reordered)),
        (10, " ".join(reordered)),
        (10, "too short"),
        (11, "“" + ", ".join(item).upper() + "”"),
        (12, " ".join(item[:15])),
        (13, " ".join(item[:14] + item[:14])),
        (14, " ".join(reversed(item))),
        (15, " ".join(generate_words(2, 200_000) + item)),
        (None, "a b c d e"),
    ]
    docs = table(spark, rows)
    leaks = find_leaks(docs, table(spark, items, ITEM_SCHEMA))
    expected = [
        (10, 1, 1.0),
        (11, 1, 1.0),
        (12, 1, 0.5),
        (15, 1, 1.0),
        (None, None, 5 / 6),
    ]
    assert collect_row_counts(leaks, "doc_id", "item_id", "coverage") == Counter(
        expected
    )
    tiles = leaks.filter("doc_id = 10").first().tiles
    assert list(map(tuple, tiles)) == [(8, 20, 12), (20, 0, 10), (0, 11, 8)]

    report = build_contamination_report(docs, leaks)
    assert collect_row_counts(report, "contaminated") == {
        (True,): 6,
        (False,): len(rows) - 6,
    }
    clean_df = drop_contaminated(docs, leaks)
    assert sorted(r.doc_id for r in clean_df.collect()) == [
        *range(len(EDGE_CASE_TEXTS)),
        10,
        13,
        14,
    ]
    assert_extra_columns_preserved(clean_df)


def test_finds_all_leaks_when_items_share_a_template(strained_spark):
    template = generate_words(3, 8)
    items = [
        (i, " ".join(template + generate_words(100 + i, i % 20))) for i in range(40)
    ]
    rows = [
        (i, " ".join(generate_words(100 + i, i % 13) + ["then"] + template[i % 3 :]))
        for i in range(30)
    ]
    expected = []
    for doc_id, text in rows:
        for item_id, item in items:
            n_covered = sum(
                tile[2]
                for tile in compute_reference_tiles(item.split(), text.split(), 5)
            )
            if 2 * n_covered >= len(item.split()):
                expected.append((doc_id, item_id))
    leaks = find_leaks(
        table(strained_spark, rows), table(strained_spark, items, ITEM_SCHEMA)
    )
    assert collect_row_counts(leaks, "doc_id", "item_id") == Counter(expected)


def test_report_matches_substring_search_on_full_dataset(spark, large_tables):
    def normalize_text(row):
        return " ".join(re.findall(r"\w+", row.text.lower()))

    docs, items = (
        queries.read_table(spark, large_tables, n) for n in ("documents", "benchmark")
    )
    passages = list(map(normalize_text, items.collect()))
    texts = {doc.doc_id: normalize_text(doc) for doc in docs.collect()}
    expected = Counter(
        (i, any(p in text for p in passages)) for i, text in texts.items()
    )
    report = queries.benchmark_decontamination(spark, large_tables)
    assert collect_row_counts(report, "doc_id", "contaminated") == expected


def test_empty_tables(spark):
    rows = [(1, "a b c d e f")]
    assert find_leaks(table(spark, []), table(spark, rows, ITEM_SCHEMA)).isEmpty()
    assert find_leaks(table(spark, rows), table(spark, [], ITEM_SCHEMA)).isEmpty()


def test_indexed_tiling_matches_unindexed_tiling():
    rng = np.random.default_rng(0)
    for _ in range(500):
        pattern, text = (
            rng.integers(0, 4, rng.integers(n), np.uint64) for n in (20, 120)
        )
        width = int(rng.integers(1, 6))
        assert IndexedText(text, width).tiles(pattern) == greedy_string_tiling(
            pattern, text, width
        )


def test_finds_all_items_in_document_containing_entire_benchmark(spark):
    items = [(i, " ".join(generate_words(100 + i, 30))) for i in range(3_000)]
    docs = table(spark, [(1, " ".join(text for _, text in items))])
    leaks = find_leaks(docs, table(spark, items, ITEM_SCHEMA)).collect()
    assert {row.item_id: row.tiles for row in leaks} == {
        i: [(0, 30 * i, 30)] for i, _ in items
    }
