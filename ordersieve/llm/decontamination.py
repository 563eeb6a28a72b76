"""Detect documents that contain a benchmark item, either intact or as reordered fragments.

A seed is a token n-gram of the minimum tile length. A size-bounded Bloom filter drops documents
with no matching seed before the shuffle, and the rest are joined to items on their seeds. Shared
seeds give an upper bound on tile coverage, so only pairs that could reach the threshold are tiled.
Each document's candidate items are batched, so that a document containing an entire benchmark is
not read once per item.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersieve.llm import arrays
from ordersieve.llm.bloom import BloomFilter, build_bloom_predicate
from ordersieve.llm.tables import (
    nest_row,
    row_key,
    materialize_table,
    with_text_metrics,
)
from ordersieve.llm.tiling import IndexedText
from ordersieve.llm.words import KarpRabin, TokenizedTexts
from ordersieve.operators.lookup import lookup_join, salted_join
from ordersieve.sources.scratch import temporary_folder

# Seeds shared by more items than this are template text, too unselective for finding candidates.
COMMON_SEED_ITEMS = 16
# Keep false positives rare: a document has hundreds of seeds and passes if any one of them does.
_FILTER_BITS_PER_SEED = 256
_ITEMS_PER_BATCH = 512
_ASCII_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_TO_SPACES = bytes.maketrans(_ASCII_SEPARATORS, b" " * len(_ASCII_SEPARATORS))
_TILE = pa.struct(
    [(name, pa.int32()) for name in ("item_start", "doc_start", "length")]
)


def tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split into lowercase runs of letters, marks and digits, so matching ignores punctuation."""
    lowercased = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    data, offsets = arrays.from_binary_array(lowercased.fill_null(""))
    normalized = np.frombuffer(data.tobytes().translate(_TO_SPACES), np.uint8)
    return TokenizedTexts(arrays.to_binary_array(normalized, offsets))


def _seeds(tokens: TokenizedTexts, width: int) -> tuple[np.ndarray, np.ndarray]:
    starts, offsets = tokens.windows(width)
    return KarpRabin(tokens.hashes()).of(starts, width).view(np.int64), offsets


def _find_candidate_pairs(
    candidate_docs: DataFrame, seeds: DataFrame, width: int, min_coverage: float
) -> DataFrame:
    """Return the (`suspect`, `item`) pairs whose shared seeds cover `min_coverage` of the item.

    If an item's template seeds cannot reach the threshold alone, they are excluded from the join
    and assumed to match. This is safe because any document that reaches the threshold must also
    contain one of the item's other seeds.
    """

    def meets_min_coverage(starts: Column) -> Column:
        covered_positions = F.flatten(
            F.transform(starts, lambda start: F.sequence(start, start + width - 1))
        )
        return (
            F.size(F.array_distinct(covered_positions)) / F.col("item_tokens")
            >= min_coverage
        )

    all_starts = F.flatten(F.collect_list("starts")).alias("starts")
    common_seeds = (
        seeds.groupBy("seed").count().filter(F.col("count") > COMMON_SEED_ITEMS)
    )
    flagged_seeds = lookup_join(
        seeds, common_seeds.select("seed", F.lit(True).alias("common")), ["seed"]
    )
    templates = (
        flagged_seeds.filter("common")
        .groupBy("item", "item_tokens", "common")
        .agg(all_starts)
    )
    low_coverage_templates = templates.filter(~meets_min_coverage(F.col("starts")))
    assumed_matches = low_coverage_templates.selectExpr(
        "item", "common", "starts AS granted"
    )
    join_seeds = flagged_seeds.join(assumed_matches, ["item", "common"], "anti")

    doc_seeds = candidate_docs.select("suspect", F.explode("seeds").alias("seed"))
    shared_seeds = lookup_join(
        doc_seeds, join_seeds, ["seed"], "inner", repeated_keys=True
    )
    pairs = shared_seeds.groupBy("suspect", "item", "item_tokens").agg(all_starts)
    is_candidate = meets_min_coverage(
        F.concat("starts", F.ifnull("granted", F.array()))
    )
    return (
        lookup_join(pairs, assumed_matches, ["item"])
        .filter(is_candidate)
        .select("suspect", "item")
    )


def _compute_tiles(
    pairs: DataFrame,
    candidate_docs: DataFrame,
    items: DataFrame,
    min_tile: int,
    folder: str,
) -> DataFrame:
    """Return `row_key`, `item_id`, `item_tokens` and `tiles` for each candidate pair."""

    @F.arrow_udf("array<array<struct<item_start: int, doc_start: int, length: int>>>")
    def find_tiles(item_batches: pa.Array, texts: pa.Array) -> pa.Array:
        tiles = []
        for row, item_texts in enumerate(item_batches):
            indexed_text = IndexedText(
                tokenize(texts[row : row + 1]).hashes(), min_tile
            )
            tokens = tokenize(item_texts.values)
            tiles.append(
                list(
                    map(
                        indexed_text.tiles,
                        np.split(tokens.hashes(), tokens.bounds[1:-1]),
                    )
                )
            )
        return pa.array(tiles, pa.list_(pa.list_(_TILE)))

    row_number = F.row_number().over(Window.partitionBy("suspect").orderBy("item"))
    batched_pairs = pairs.withColumn("lot", F.ceil(row_number / _ITEMS_PER_BATCH))
    candidate_items = lookup_join(
        batched_pairs, items.drop("seeds"), ["item"], "inner", sample_from=pairs
    )
    items_agg = F.collect_list(F.struct("item_id", "item_tokens", "text")).alias(
        "items"
    )
    docs_with_items = (
        candidate_items.groupBy("suspect", "lot")
        .agg(items_agg)
        .join(candidate_docs, "suspect")
    )
    item_cols = (
        "items.item_id",
        "items.item_tokens",
        find_tiles("items.text", "text").alias("tiles"),
    )
    tiled = materialize_table(docs_with_items.select("row_key", *item_cols), folder)
    return tiled.select(
        "row_key", F.inline(F.arrays_zip("item_id", "item_tokens", "tiles"))
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    min_tile: int = 5,
    min_coverage: float = 0.5
) -> DataFrame:
    """Return a row for each document and `benchmark` item (item_id, text) that leaked into it.

    An item has leaked if tiles of at least `min_tile` tokens cover `min_coverage` of its tokens.
    The output columns are `doc_id`, `item_id`, `coverage`, `tiles` (item_start, doc_start and
    length, in tokens) and the document's `row_key`.

    Null texts and texts shorter than `min_tile` tokens never match. IDs may be null or non-unique,
    and duplicate rows in either input count once. No other columns are read, and the result is
    empty if either input is empty.
    """
    if min_tile < 1 or not 0 < min_coverage <= 1:
        raise ValueError("need min_tile >= 1 and 0 < min_coverage <= 1")

    def extract_item_seeds(texts: pa.Array) -> list[pa.Array]:
        tokens = tokenize(texts)
        return [
            pa.array(tokens.counts),
            arrays.to_list_array(*_seeds(tokens, min_tile)),
        ]

    def extract_candidate_seeds(texts: pa.Array) -> list[pa.Array]:
        seeds, offsets = _seeds(tokenize(texts), min_tile)
        in_filter = seed_filter.may_hold(seeds)
        return [
            arrays.to_list_array(
                seeds[in_filter],
                arrays.lengths_to_offsets(arrays.list_sums(in_filter, offsets)),
            )
        ]

    with temporary_folder(docs.sparkSession, "leaks") as folder:
        items = benchmark.select("item_id", "text").distinct()
        items = with_text_metrics(
            items, extract_item_seeds, "item_tokens long, seeds array<long>"
        )
        items = materialize_table(
            items.withColumn("item", F.monotonically_increasing_id()), folder
        )
        exploded_seeds = items.select(
            "item", "item_tokens", F.posexplode("seeds").alias("start", "seed")
        )
        starts = F.collect_list("start").alias("starts")
        seeds = materialize_table(
            exploded_seeds.groupBy("item", "item_tokens", "seed").agg(starts), folder
        )
        seed_filter = BloomFilter(seeds.select("seed"), _FILTER_BITS_PER_SEED)

        docs_with_seeds = with_text_metrics(
            docs.select(row_key(), "text"), extract_candidate_seeds, "seeds array<long>"
        )
        candidate_docs = docs_with_seeds.filter("size(seeds) > 0").withColumns(
            {
                "seeds": F.array_distinct("seeds"),
                "suspect": F.monotonically_increasing_id(),
            }
        )
        candidate_docs = materialize_table(candidate_docs, folder)
        pairs = materialize_table(
            _find_candidate_pairs(candidate_docs, seeds, min_tile, min_coverage), folder
        )

        tiled = _compute_tiles(pairs, candidate_docs, items, min_tile, folder)
        covered_tokens = F.aggregate(
            "tiles.length", F.lit(0), lambda total, length: total + length
        )
        coverage = (covered_tokens / F.col("item_tokens")).alias("coverage")
        leaks = tiled.select("row_key.doc_id", "item_id", coverage, "tiles", "row_key")
        return materialize_table(
            leaks.filter(F.col("coverage") >= min_coverage).distinct()
        )


def build_contamination_report(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Report `doc_id`, a `contaminated` flag and the `leaked_items` count for each row of `docs`.

    `item_id` and `coverage` describe the item with the highest coverage, with ties broken by the
    smallest ID. For a clean document they are null and 0.
    """
    summary = leaks.groupBy("row_key").agg(
        F.count("*").alias("leaked_items"),
        F.min_by("item_id", F.struct(-F.col("coverage"), "item_id")).alias("item_id"),
        F.max("coverage").alias("coverage"),
    )
    return salted_join(docs.select(row_key()), summary, ["row_key"]).selectExpr(
        "row_key.doc_id AS doc_id",
        "leaked_items IS NOT NULL AS contaminated",
        "ifnull(leaked_items, 0) AS leaked_items",
        "item_id",
        "ifnull(coverage, 0) AS coverage",
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop documents listed in `leaks`. Other rows, including duplicates, are kept unchanged."""
    keyed_docs = nest_row(docs, row_key())
    is_candidate = build_bloom_predicate(leaks, "row_key")
    false_positives = salted_join(
        keyed_docs.filter(is_candidate), leaks.select("row_key"), ["row_key"], "anti"
    )
    return keyed_docs.filter(~is_candidate).unionByName(false_positives).select("row.*")
