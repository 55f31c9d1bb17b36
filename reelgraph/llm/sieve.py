"""A Bloom filter using built-in Spark functions, to avoid shuffling large rows that have no join match.

The filter has a fixed number of words, which bounds its broadcast size. Beyond about twenty million
hashes the false positive rate keeps rising, until the downstream exact join does all the filtering.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgraph.llm.corpus import unique_column_name

BLOOM_FILTER_WORDS = 1 << 20


def apply_bloom_filter(
    df: DataFrame,
    build_side: DataFrame,
    hash_col: Column,
    row_hash: Column | None = None,
) -> DataFrame:
    """Keep the rows of ``df`` whose hash may occur in ``build_side``.

    Both sides use ``hash_col``, unless ``row_hash`` overrides it for ``df``.
    """
    return _probe_bloom_filter(
        df,
        build_side,
        hash_col,
        hash_col if row_hash is None else row_hash,
        passing=True,
    )


def bloom_anti_join(df: DataFrame, exclusions: DataFrame, join_key: str) -> DataFrame:
    """Anti-join ``df`` with the materialized table ``exclusions``.

    Scans ``df`` twice, but shuffles only the rows that pass the Bloom filter.
    """
    hash_col = F.xxhash64(join_key)
    false_positives = apply_bloom_filter(df, exclusions, hash_col).join(
        exclusions, join_key, "left_anti"
    )
    return _probe_bloom_filter(
        df, exclusions, hash_col, hash_col, passing=False
    ).unionByName(false_positives)


def _probe_bloom_filter(
    df: DataFrame,
    build_side: DataFrame,
    hash_col: Column,
    row_hash: Column,
    passing: bool,
) -> DataFrame:
    word_col = unique_column_name(df, "sieve_word")
    mask_col = unique_column_name(df, "sieve_mask")
    bloom_filter = build_side.groupBy(_bloom_word_index(hash_col).alias(word_col)).agg(
        F.bit_or(_bloom_bit_mask(hash_col)).alias(mask_col)
    )
    joined = df.join(
        F.broadcast(bloom_filter),
        _bloom_word_index(row_hash) == F.col(word_col),
        "inner" if passing else "left",
    )
    might_contain = F.col(mask_col).bitwiseOR(_bloom_bit_mask(row_hash)) == F.col(
        mask_col
    )
    return joined.where(
        might_contain if passing else ~F.coalesce(might_contain, F.lit(False))
    ).drop(word_col, mask_col)


def _bloom_word_index(hash_col: Column) -> Column:
    return F.pmod(hash_col, F.lit(BLOOM_FILTER_WORDS))


def _bloom_bit_mask(hash_col: Column) -> Column:
    first_bit, second_bit, third_bit = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("bigint"),
            F.shiftright(hash_col, shift).bitwiseAND(63).cast("int"),
        )
        for shift in (40, 46, 52)
    )
    return first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
