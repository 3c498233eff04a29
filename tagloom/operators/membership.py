"""A blocked Bloom filter stored as a table, so it need not fit on one machine to build or probe.

All bits for a key fall in one 64-bit word, so building the filter is a group-by on the word index
and probing it is a single join.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    call_function,
    col,
    equal_null,
    expr,
    get,
    lit,
    pmod,
    xxhash64,
)

from tagloom.operators.lookup import Lookup

# 16 bits per key with six hash functions give a false positive rate of about 0.4%.
_KEYS_PER_WORD = 4
_BITS_SET_PER_KEY = 6
# The prefilter is broadcast in pages of about 320 bytes each, so it never exceeds 64 MiB.
_WORDS_PER_PAGE = 32
_MAX_PAGES = 200_000


def build_bloom_filter(rows: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter on ``key``, returning ``word_no``, ``bits`` and its size in ``words``."""
    num_words = rows.agg(approx_count_distinct(key)).first()[0] // _KEYS_PER_WORD + 1
    return rows.groupBy(_word_index(key, num_words).alias("word_no")).agg(
        bit_or(_bit_mask(key)).alias("bits"),
        lit(num_words).cast("bigint").alias("words"),
    )


def with_membership(
    rows: DataFrame, key: str, bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``, which is true for every key in the filter and for rare false positives."""
    size_row = bloom_filter.select("words").first()
    indexed = rows.withColumn(
        "word_no", _word_index(key, size_row.words if size_row else 1)
    )
    mask = _bit_mask(key)
    joined = Lookup(bloom_filter.drop("words"), ["word_no"]).join(indexed, "left")
    has_all_bits = equal_null(mask.bitwiseAND(col("bits")), mask)
    return joined.select(*rows.columns, has_all_bits.alias(output_col))


def bloom_prefilter(
    rows: DataFrame, key: Column, target_keys: DataFrame, num_keys: int
) -> DataFrame:
    """Keep the ``rows`` whose ``key`` may be among the ``num_keys`` values in ``target_keys``.

    ``rows`` is not shuffled, so this avoids most of the shuffle in a subsequent exact join. The
    filter size is capped: beyond 25 million keys the false positive rate rises, but there are no
    false negatives. ``target_keys`` must have a single column of the same type as ``key``.
    """
    if [dtype for _, dtype in target_keys.dtypes] != [
        dtype for _, dtype in rows.select(key).dtypes
    ]:
        raise TypeError("the wanted values must be one column of the key's type")
    num_pages = min(num_keys // (_KEYS_PER_WORD * _WORDS_PER_PAGE) + 1, _MAX_PAGES)
    word_exprs = ", ".join(
        f"bit_or(if(slot = {slot}, bits, 0L))" for slot in range(_WORDS_PER_PAGE)
    )
    pages = (
        target_keys.toDF("value")
        .select(*_locate_in_pages(col("value"), num_pages))
        .toDF("page", "slot", "bits")
        .groupBy("page")
        .agg(expr(f"array({word_exprs}) AS words"))
    )
    page, slot, mask = _locate_in_pages(key, num_pages)
    has_all_bits = get(pages["words"], slot).bitwiseAND(mask) == mask
    return rows.join(
        broadcast(pages), (pages["page"] == page) & has_all_bits, "left_semi"
    )


def _locate_in_pages(key: Column, num_pages: int) -> tuple[Column, Column, Column]:
    slot = pmod(F.hash(key), _WORDS_PER_PAGE)
    return _word_index(key, num_pages), slot, _bit_mask(key)


def _word_index(key: Column | str, num_words: int) -> Column:
    return pmod(xxhash64(key), lit(num_words))


def _bit_mask(key: Column | str) -> Column:
    positions = [
        pmod(xxhash64(lit(seed), key), 64).cast("int")
        for seed in range(_BITS_SET_PER_KEY)
    ]
    one = expr("1L")
    return reduce(
        Column.bitwiseOR, [call_function("shiftleft", one, pos) for pos in positions]
    )
