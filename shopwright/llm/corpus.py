"""Column expressions shared by all text operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwright.functions.columns import quoted
from shopwright.session import configure

WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<name>.parquet` in `folder`."""
    return configure(spark).read.parquet(f"{folder}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def extract_words(text: Column) -> Column:
    """Split `text` into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def is_held_out(folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `folds`, equals `fold`. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(
        fold
    )


def document_key() -> Column:
    """Build a non-null key shared by rows with the same id and text. It sorts by id, nulls last."""
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row. Otherwise a lambda would recompute it for each element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def pack_row(docs: DataFrame, *exclude: str) -> Column:
    """Pack all columns except `exclude` into a `row` struct to avoid name collisions with intermediate columns."""
    return F.struct(*map(quoted, docs.drop(*exclude).columns)).alias("row")


def unpack_row(df: DataFrame, **outputs: Column) -> DataFrame:
    """Restore the columns packed by `pack_row` and add `outputs`, replacing any columns with the same name."""
    row = F.col("row")
    for name, value in outputs.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def filter_kept_rows(
    docs: DataFrame, mark_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the rows of `docs` that `mark_fn` flags as `kept`, deduplicated by id and text."""
    kept_keys = (
        mark_fn(docs.select("doc_id", "text", document_key().alias("key")))
        .where("kept")
        .select("key")
    )
    deduplicated = docs.select(
        pack_row(docs), document_key().alias("key")
    ).dropDuplicates(["key"])
    return unpack_row(deduplicated.join(kept_keys, "key", "left_semi"))
