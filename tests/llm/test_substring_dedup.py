"""Test substring deduplication against a brute-force n-gram counting reference."""

import random
from collections import Counter
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordersieve.llm.substring_dedup import remove_duplicate_substrings
from ordersieve.llm.suffix_tree import iter_internal_nodes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    apply_random_edits,
    generate_words,
    table,
    words_of,
)


def compute_reference_dedup(rows, width):
    def get_ngrams(words):
        return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]

    counts = Counter(ngram for _, text in rows for ngram in get_ngrams(words_of(text)))
    for doc_id, text in rows:
        words = words_of(text)
        starts = [i for i, ngram in enumerate(get_ngrams(words)) if counts[ngram] > 1]
        removed = {i + j for i in starts for j in range(width)}
        yield doc_id, len(words), len(removed), tuple(
            w for i, w in enumerate(words) if i not in removed
        )


def assert_matches_reference(spark, rows, width, **size_options):
    result = remove_duplicate_substrings(
        table(spark, rows), min_words=width, **size_options
    ).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_removed, tuple(words_of(r.text))) for r in result
    ]
    assert Counter(actual) == Counter(compute_reference_dedup(rows, width))
    assert all(sum(span.length for span in r.removed) == r.n_removed for r in result)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a", "ab", "a\x01", "b"]), min_size=1, max_size=6)
    )
)
def test_leaf_parent_depth_equals_longest_common_prefix_length(suffixes):
    encoded = ["".join(f"{word} " for word in suffix).encode() for suffix in suffixes]
    depths = {
        leaf: node.depth
        for node in iter_internal_nodes(encoded)
        for leaf in node.leaves
    }
    assert depths == {
        i: max(
            (len(commonprefix([suffix, s])) for s in suffixes[:i] + suffixes[i + 1 :]),
            default=0,
        )
        for i, suffix in enumerate(suffixes)
    }


def test_edge_case_and_very_long_documents(spark):
    passage, below_threshold, duplicate = (
        " ".join(generate_words(*args)) for args in ((1, 35), (2, 34), (3, 40))
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, f"x {passage} y"),
        (10, passage.replace(" ", "\n\t")),
        (None, f"p {below_threshold} q"),
        (None, f"r {below_threshold} s"),
        (11, duplicate),
        (11, duplicate),
        (12, "again " * 36),
        (13, "alone " * 35),
        (
            14,
            " ".join(
                generate_words(4, 150_000)
                + generate_words(4, 60)
                + generate_words(5, 50_000)
            ),
        ),
        (15, passage.upper()),
        (16, "z" * 300_000),
    ]
    assert_matches_reference(spark, rows, 35)


@pytest.mark.parametrize("group_bytes", [6_000, 1 << 20])
def test_extending_skewed_prefixes_does_not_change_result(spark, group_bytes):
    rng = random.Random(0)
    passage = generate_words(6, 14)
    rows = [
        (i, " ".join(generate_words(i, rng.randrange(40), vocabulary=3)))
        for i in range(40)
    ]
    for i in range(100, 190):
        rows.append(
            (
                i,
                " ".join(
                    [apply_random_edits(passage, i, i % 3 // 2), *generate_words(i, 9)]
                ),
            )
        )
    rows += [(200, " ".join(passage[:9]))] * 60
    assert_matches_reference(spark, rows, 6, block_bytes=400, group_bytes=group_bytes)


def test_preserves_remaining_text_byte_for_byte(spark):
    rows = [
        (1, " keep\tthis a b c\n\nand  this "),
        (2, "a b c"),
        (3, "so a  b c\n"),
        (4, None),
    ]
    result = remove_duplicate_substrings(table(spark, rows), min_words=3)
    assert {
        r.doc_id: (r.text, list(map(tuple, r.removed))) for r in result.collect()
    } == {
        1: (" keep\tthis and  this ", [(2, 3)]),
        2: ("", [(0, 3)]),
        3: ("so ", [(1, 3)]),
        4: (None, []),
    }
    assert_extra_columns_preserved(result, "n_words", "removed")


def test_columns_of_any_type_pass_through_in_any_time_zone(strained_spark):
    extra_columns = (
        "timestamp_seconds(1)",
        "map('k', array(timestamp_seconds(2)))",
        "1.5",
        "X'FF'",
    )
    docs_df = strained_spark.range(1).selectExpr("'some words' AS text", *extra_columns)
    assert remove_duplicate_substrings(docs_df).first()[:5] == tuple(docs_df.first())


def test_empty_table(spark):
    assert remove_duplicate_substrings(table(spark, [])).collect() == []
