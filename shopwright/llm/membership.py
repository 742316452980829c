"""Approximate membership filter that flags rows by hash during a scan, so other texts are not processed or shuffled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITMAP_WORDS = 1 << 21


def flag_possible_members(
    df: DataFrame, members: DataFrame, hash_col: str, name: str
) -> DataFrame:
    """Add a boolean column `name`, true where the 64-bit `hash_col` occurs in `members`. False positives are possible.

    Members are stored in a single-hash Bloom filter of at most `BITMAP_WORDS` rows, which bounds the broadcast size.
    More members only raise the false positive rate.
    """
    bitmap = members.groupBy(_word(hash_col).alias("_word")).agg(
        F.bit_or(_bit_mask(hash_col)).alias("_bits")
    )
    joined = df.join(F.broadcast(bitmap), _word(hash_col) == F.col("_word"), "left")
    return joined.withColumn(
        name, F.zeroifnull("_bits").bitwiseAND(_bit_mask(hash_col)) != 0
    ).drop("_word", "_bits")


def _word(hash_col: str) -> Column:
    return F.shiftrightunsigned(hash_col, 6) % BITMAP_WORDS


def _bit_mask(hash_col: str) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.col(hash_col).bitwiseAND(63).cast("int")
    )
