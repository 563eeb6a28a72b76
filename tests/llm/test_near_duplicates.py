"""Test near-duplicate clusters against all-pairs comparison, and sketches against exact Jaccard."""

from collections import Counter
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pytest

from ordersieve.llm import arrays, hyperminhash, linkage, near_duplicates, queries
from ordersieve.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
from ordersieve.llm.overlap import filter_by_overlap_bound
from ordersieve.sources.inputs import inline_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    collect_row_counts,
    apply_random_edits,
    generate_words,
    table,
    words_of,
)

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def compute_reference_components(rows, width):
    def extract_shingles(text):
        words = words_of(
            (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
        )
        return {
            tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
        } - {()}

    shingle_sets = [extract_shingles(text) for _, text in rows]
    labels = list(range(len(rows)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= 80 * len(left | right):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels, strict=True):
        member_ids = [row[0] for row, c in zip(rows, labels, strict=True) if c == label]
        min_id = min((i for i in member_ids if i is not None), default=None)
        yield doc_id, len(shingles), min_id, doc_id == min_id


def build_sketches(*sets):
    hashes = [
        np.sort(arrays.splitmix64(np.array(values, np.uint64) + np.uint64(1)))
        for values in sets
    ]
    return hyperminhash.compute_sketches(
        np.concatenate(hashes), arrays.lengths_to_offsets(list(map(len, sets)))
    )


@pytest.mark.parametrize("size", [9, 180, 9_000])
def test_jaccard_estimates_and_band_collisions_track_true_similarity(size):
    estimates, collision_rates = [], []
    for start in range(0, 400 * size, 2 * size):
        union = range(start, start + size + size // 9)
        sketches = build_sketches(union[:size], union[-size:])
        estimates.append(
            hyperminhash.Sketches(sketches).jaccard(0, np.array([1]))[0][0]
        )
        collision_rates.append(
            np.equal(*hyperminhash.compute_band_keys(sketches, 6)).mean()
        )
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.01)
    assert np.mean(collision_rates) == pytest.approx(0.8**6, abs=0.02)
    assert min(collision_rates) > 0


def test_jaccard_estimate_corrects_for_random_collisions():
    registers = build_sketches(
        *(range(start, start + 3_000) for start in range(0, 900_000, 3_000))
    )
    disjoint_sketches = hyperminhash.Sketches(registers)
    corrected = np.mean(
        [disjoint_sketches.jaccard(i, np.arange(150, 300))[0] for i in range(150)]
    )
    uncorrected = np.mean(registers[:150, None] == registers[None, 150:])
    assert abs(corrected) < uncorrected / 5
    assert hyperminhash.estimate_cardinalities(registers).mean() == pytest.approx(
        3_000, rel=0.03
    )


def test_handles_edge_case_documents_and_threshold_boundary(spark):
    long_doc = generate_words(1, 120_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS + EDGE_CASE_TEXTS),
        (20, "a b c d e"),
        (21, "A B\nc d e f"),
    ]
    rows += [
        (22, "p q r s"),
        (23, "p q r s t"),
        (24, "É x"),
        (25, "é x"),
        (26, "ONE"),
        (26, "two"),
    ]
    rows += [(None, "two"), (None, "three"), (27, "twin row"), (27, "twin row")]
    rows += [
        (28, " ".join(long_doc)),
        (29, apply_random_edits(long_doc, 1, 500)),
        (30, " ".join(long_doc[:60_000])),
    ]
    result = find_near_duplicate_clusters(table(spark, rows), shingle_words=2)
    assert collect_row_counts(result, *COLUMNS) == Counter(
        compute_reference_components(rows, 2)
    )


def test_handles_large_buckets_and_transitive_matches_across_chunks(
    strained_spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "CHUNK_DOCUMENTS", 4)
    template = generate_words(2, 100)
    long_doc = generate_words(3, 500)
    texts = [apply_random_edits(template, i, i % 9) for i in range(150)]
    texts += [" ".join(long_doc[start : start + 100]) for start in range(0, 400, 10)]
    texts += [
        " ".join(generate_words(4, 60) + generate_words(i // 2, 12) + [f"own{i}"])
        for i in range(1000, 1060)
    ]
    rows = list(enumerate(texts))
    result = find_near_duplicate_clusters(table(strained_spark, rows), shingle_words=2)
    assert collect_row_counts(result, *COLUMNS) == Counter(
        compute_reference_components(rows, 2)
    )


def test_avoids_all_pairs_comparison_for_templated_pages(spark, monkeypatch):
    assignment_counts = []
    original_link_tiles = linkage._link_tiles

    def spy_link_tiles(assignments_df, *args):
        assignment_counts.append(assignments_df.count())
        return original_link_tiles(assignments_df, *args)

    monkeypatch.setattr(linkage, "_link_tiles", spy_link_tiles)
    monkeypatch.setattr(near_duplicates, "CHUNK_DOCUMENTS", 8)
    pages = [
        generate_words(7, 100) + generate_words(seed, 20) for seed in range(1000, 1400)
    ]
    pages += [
        generate_words(8, 100) + generate_words(seed, 45) for seed in range(2000, 2400)
    ]
    rows = list(
        enumerate(
            [
                *map(" ".join, pages),
                *(apply_random_edits(p, 1, 2) for p in pages[::100]),
            ]
        )
    )
    result = find_near_duplicate_clusters(table(spark, rows), shingle_words=2)
    assert collect_row_counts(result, *COLUMNS) == Counter(
        compute_reference_components(rows, 2)
    )
    assert max(assignment_counts) < 5 * len(rows)


def test_overlap_filter_keeps_pairs_at_exact_threshold(spark, folder):
    nodes = {
        "eight of ten": (0, range(0, 9)),
        "its partner": (1, range(1, 10)),
        "four of five": (2, range(20, 24)),
        "its superset": (3, range(20, 25)),
        "mostly its own": (4, range(5, 20)),
        "linked already": (5, range(30, 50)),
        "linked with it": (5, range(31, 50)),
    }
    rows = [
        (0, name, component, list(shingles))
        for name, (component, shingles) in nodes.items()
    ]
    rows += [
        (1, f"page {n}", n, [*range(100, 185), *range(n, n + 15)])
        for n in (200, 300, 400)
    ]
    input_df = inline_rows(
        spark, rows, "crowd int, node string, component int, shingles array<int>"
    )
    filtered_df = filter_by_overlap_bound(
        input_df.drop("shingles"), input_df, 0.8, folder
    )
    assert {row.node for row in filtered_df.collect()} == set(list(nodes)[:4])


def test_clusters_match_reference_on_full_dataset(spark, small_tables):
    rows = (
        queries.read_table(spark, small_tables, "documents")
        .select("doc_id", "text")
        .collect()
    )
    result = queries.near_duplicates(spark, small_tables)
    assert collect_row_counts(result, *COLUMNS) == Counter(
        compute_reference_components(rows, 2)
    )


def test_keeps_exactly_one_row_per_cluster(spark):
    doc_a = generate_words(5, 300)
    doc_b = generate_words(6, 300)
    rows = [
        (7, apply_random_edits(doc_a, 1, 1)),
        (3, apply_random_edits(doc_a, 2, 1)),
        (3, apply_random_edits(doc_a, 3, 1)),
    ]
    rows += [(None, " ".join(doc_b))] * 3 + [
        (3, "same id, other text"),
        (8, None),
        (9, None),
    ]
    deduplicated_df = drop_near_duplicates(table(spark, rows))
    assert collect_row_counts(deduplicated_df, "doc_id") == {
        (3,): 2,
        (None,): 1,
        (8,): 1,
        (9,): 1,
    }
    assert_extra_columns_preserved(deduplicated_df)


def test_empty_table(spark):
    assert find_near_duplicate_clusters(table(spark, [])).collect() == []
