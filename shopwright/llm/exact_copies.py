"""Exact deduplication in stages: compare lengths, then prefix hashes, then full-text hashes."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwright.llm.corpus import (
    WHITESPACE,
    pack_row,
    filter_kept_rows,
    unpack_row,
    text_or_empty,
)
from shopwright.llm.membership import flag_possible_members
from shopwright.operators.joins import lookup_join
from shopwright.session import checkpoint

Normaliser = Callable[[Column], Column]


def without_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace from `text`."""
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), WHITESPACE, text)


def mark_exact_duplicates(
    docs: DataFrame, normalise: Normaliser = without_whitespace, prefix_chars: int = 64
) -> DataFrame:
    """Replace each row's text with the `keep_id` and `group_size` of its duplicate group and a `kept` flag.

    Texts that are identical after `normalise` form a group. A full SHA-256 digest is computed only for texts that
    match another on length and on the hash of the first `prefix_chars` characters. Text is never shuffled.

    Exactly one row per group is kept: the one with the most code points before normalisation, with ties broken by
    smallest id, nulls last. Duplicate rows count towards the group size, and at most one of them is kept. Null, empty
    and blank texts are treated as equal.
    """
    fingerprinted = docs.select(
        pack_row(docs, "text"),
        F.length(text_or_empty()).alias("code_points"),
        normalise(text_or_empty()).alias("content"),
    ).withColumns(
        {
            "length": F.octet_length("content"),
            "prefix": F.xxhash64(
                F.octet_length("content"), F.substring("content", 1, prefix_chars)
            ),
        }
    )
    fingerprints = checkpoint(fingerprinted.select("length", "prefix"))
    same_length = lookup_join(
        fingerprints,
        _find_duplicate_values(fingerprints, "length"),
        "length",
        "left_semi",
    )
    flagged = flag_possible_members(
        fingerprinted,
        _find_duplicate_values(same_length, "prefix"),
        "prefix",
        "survives",
    )

    doc_id = F.col("row.doc_id")
    precedence = F.struct(
        -F.col("code_points"), doc_id.isNull(), doc_id, F.monotonically_increasing_id()
    )
    digest = F.when(F.col("survives"), F.unhex(F.sha2("content", 256)))
    digests = checkpoint(
        flagged.select("row", precedence.alias("precedence"), digest.alias("digest"))
    )

    candidates = digests.where(F.col("digest").isNotNull())
    groups = candidates.groupBy("digest").agg(
        F.min("precedence").alias("best"), F.count("*").alias("size")
    )
    singletons = digests.where(F.col("digest").isNull()).withColumns(
        {"best": F.col("precedence"), "size": F.lit(1)}
    )
    return unpack_row(
        lookup_join(candidates, groups, "digest", "inner").unionByName(singletons),
        keep_id=F.col("best.doc_id"),
        group_size=F.col("size"),
        kept=F.col("best") == F.col("precedence"),
    )


def drop_exact_duplicates(
    docs: DataFrame, normalise: Normaliser = without_whitespace
) -> DataFrame:
    """Return the rows that `mark_exact_duplicates` keeps, with all their original columns."""
    return filter_kept_rows(docs, lambda df: mark_exact_duplicates(df, normalise))


def _find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(column).count().where(F.col("count") > 1).select(column)
