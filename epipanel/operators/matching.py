"""Bloom filter pruning for joins whose other side is too large to broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    xxhash64,
)

from epipanel.operators.sizing import is_small

# Caps the broadcast size. A more saturated filter has more false positives but no false negatives.
BLOOM_FILTER_WORDS = 2_000_000


def split_by_bloom_filter(
    df: DataFrame,
    other_df: DataFrame,
    key: Sequence[str],
    num_words: int = BLOOM_FILTER_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose key may be in ``other_df`` and the rest.

    The Bloom filter is broadcast as a table of up to ``num_words`` 64-bit words. False positives
    are possible, so the first result still needs the exact join. The ``key`` columns must have the
    same types on both sides, and null may match null.
    """
    word_index = pmod(xxhash64(*key), lit(num_words))
    hash_sql = f"hash({', '.join(key)})"
    mask = expr(
        f"shiftleft(1L, {hash_sql} & 63) | shiftleft(1L, shiftright({hash_sql}, 6) & 63)"
    )
    bloom_df = broadcast(
        other_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    # Compare with zero so the word index stays the only join key, which minimizes memory use.
    has_bits = bitwise_not("_bits").bitwiseAND(mask) == 0
    may_match = (word_index == col("_word")) & has_bits
    return df.join(bloom_df, may_match, "left_semi"), df.join(
        bloom_df, may_match, "left_anti"
    )


def apply_bloom_filter(
    df: DataFrame, other_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Prefilter ``df`` to rows whose ``key`` may be in ``other_df``.

    All matches are kept, along with a few false positives. Small inputs are returned unfiltered.
    """
    return df if is_small(df) else split_by_bloom_filter(df, other_df, key)[0]
