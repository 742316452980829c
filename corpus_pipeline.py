"""Pipeline that transforms raw documents into packed training sequences.

Each stage consumes the output of the previous one. All but the last preserve the document schema (`doc_id`, `text`,
`lang`, `source`, `n_chars`) and pass through any additional columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwright.functions.columns import quoted
from shopwright.llm.corpus import WORD_PATTERN, pack_row, read_table, unpack_row
from shopwright.llm.language import fit_language_model, filter_by_language_score
from shopwright.llm.line_chunks import remove_duplicate_chunks
from shopwright.llm.mixing import assign_cyclic_weights, sample_mixture
from shopwright.llm.near_copies import drop_near_duplicates
from shopwright.llm.packing import pack_pieces
from shopwright.llm.queries import END_ID, SEQUENCE_TOKENS, SOURCE_WEIGHTS
from shopwright.llm.tokens import tokenize_into_pieces, get_tokenizer_path
from shopwright.session import configure, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Fit a language model on the `lang` labels and drop documents not primarily in one of those languages.

    Drops null texts and texts without letters, or all rows if none has a `lang`. Retained rows are unchanged.
    """
    configure(spark)
    return filter_by_language_score(docs, fit_language_model(docs))


def cut_repeated_lines(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Remove line chunks that occur earlier in the corpus and drop documents left with no words as a result.

    `n_chars` is recomputed for modified texts. Rows with no removed lines, including null and empty texts, are unchanged.
    """
    configure(spark)
    cleaned = remove_duplicate_chunks(
        docs.select(pack_row(docs, "text"), "doc_id", "text")
    )
    is_unchanged = F.col("n_removed_lines") == 0
    n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
    retained_docs = cleaned.where(is_unchanged | F.col("text").rlike(WORD_PATTERN))
    return unpack_row(retained_docs, text=F.col("text"), n_chars=n_chars).select(
        *map(quoted, docs.columns)
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest id per group. Texts without words are kept."""
    configure(spark)
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Resample by source weight, using the corpus word count as the budget. Each row appears at most three times."""
    configure(spark)
    return sample_mixture(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Tokenize and pack all rows, including duplicates. Return each piece's token `ids`, `sequence_id` and `offset`."""
    configure(spark)
    return pack_pieces(
        tokenize_into_pieces(docs, get_tokenizer_path(), END_ID, SEQUENCE_TOKENS),
        SEQUENCE_TOKENS,
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", cut_repeated_lines),
    ("near_dedup", keep_one_of_near_copies),
    ("source_mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run all stages on the documents in `source_dir`, materializing each stage's output to the shared directory."""
    docs = read_table(spark, source_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, source_dir))
    return docs
