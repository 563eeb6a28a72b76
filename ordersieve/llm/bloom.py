"""Size-bounded Bloom filters for dropping rows that cannot match before a join.

A filter uses at most 32 MB. Its false positive rate grows with the number of keys, but the
subsequent join removes false positives, so correctness is unaffected.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PROBES, _MAX_WORDS = 3, 1 << 22


class BloomFilter:
    """A blocked Bloom filter that stores all bits for a key in a single 64-bit word."""

    def __init__(self, hashes: DataFrame, bits_per_key: int):
        """Build the filter from `hashes`, a single column of uniformly distributed 64-bit values."""
        num_words = min(1 + hashes.count() * bits_per_key // 64, _MAX_WORDS)
        mask_expr = " | ".join(
            f"shiftleft(1L, int(key >> {6 * n} & 63))" for n in range(_PROBES)
        )
        keys_by_word = hashes.toDF("key").groupBy(
            F.expr(f"int((key >>> 32) % {num_words})").alias("word")
        )
        word_masks = keys_by_word.agg(
            F.bit_or(F.expr(mask_expr)).alias("bits")
        ).toArrow()
        self._words = np.zeros(num_words, np.int64)
        self._words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership. False positives are possible; false negatives are not."""
        word = self._words[(hashes >> 32 & 0xFFFFFFFF) % len(self._words)]
        bits = [word >> (hashes >> 6 * n & 63) for n in range(_PROBES)]
        return np.bitwise_and.reduce(bits) & 1 == 1


def build_bloom_predicate(df: DataFrame, key_col: str) -> Column:
    """Build a predicate on `key_col` that matches every key in `df`, plus some false positives."""
    bloom = BloomFilter(df.select(F.xxhash64(key_col)), bits_per_key=16)

    @F.arrow_udf("boolean")
    def might_contain(hashes: pa.Array) -> pa.Array:
        return pa.array(bloom.may_hold(hashes.to_numpy()))

    return might_contain(F.xxhash64(key_col))
