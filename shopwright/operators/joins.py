"""A skew-tolerant equi-join and a bitmap pre-filter for reducing join input."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwright.functions.columns import all_of

BITMAP_WORDS = 1 << 21


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join a potentially skewed `df` to a `lookup_df` that is already aggregated by the join key.

    Adaptive query execution splits a skewed partition only if both sides of the join come directly from
    a shuffle. An aggregate is already partitioned by its key, so a plain join would skip that shuffle
    and leave the hot key in one task. Also joining on the key's hash forces the shuffle, and costs
    nothing when the lookup is small enough to broadcast. `where` is an additional join condition.
    """
    keys = [keys] if isinstance(keys, str) else keys
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    conditions.append(F.hash(*keys) == F.hash(*key_aliases.values()))
    if where is not None:
        conditions.append(where)
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), all_of(conditions), how
    ).drop(*key_aliases.values())


def split_by_ids(
    df: DataFrame, ids_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose integer `key` may be in `ids_df` and definite non-matches.

    Rows with the same key stay together, and null keys are non-matches. The ids are hashed into a bitmap of at most
    `BITMAP_WORDS` rows, which bounds the broadcast size. More ids only increase the false positive rate.
    """
    long_key = F.col(key).cast("long")
    # Adjacent ids share a word, which keeps the bitmap small for dense ids.
    block_hash = F.xxhash64(F.shiftright(long_key, 6))
    word_index = F.shiftrightunsigned(block_hash, 6) % BITMAP_WORDS
    bit_mask = F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        long_key.bitwiseXOR(block_hash).bitwiseAND(63).cast("int"),
    )
    bitmap = ids_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    probed_df = df.join(F.broadcast(bitmap), word_index == F.col("_word"), "left")
    is_set = F.zeroifnull(F.col("_bits").bitwiseAND(bit_mask)) != 0
    return probed_df.where(is_set).drop("_word", "_bits"), probed_df.where(
        ~is_set
    ).drop("_word", "_bits")
