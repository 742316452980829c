"""Entry points that run one text operator, with its production settings, over all documents in a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwright.llm.context_mixing import fit_context_model, score_with_context_model
from shopwright.llm.corpus import document_key, is_held_out, read_table, text_or_empty
from shopwright.llm.exact_copies import mark_exact_duplicates, without_whitespace
from shopwright.llm.language import fit_language_model, identify_languages
from shopwright.llm.line_chunks import remove_duplicate_chunks
from shopwright.llm.mixing import assign_cyclic_weights, mix_sources
from shopwright.llm.near_copies import mark_near_duplicates
from shopwright.llm.packing import pack_pieces
from shopwright.llm.quality_grades import fit_grade_model, score_grades
from shopwright.llm.quality_rules import evaluate_quality
from shopwright.llm.tokens import tokenize_into_pieces, get_tokenizer_path
from shopwright.llm.toxicity import fit_toxicity_model, score_toxicity
from shopwright.llm.unigrams import score_with_unigrams
from shopwright.operators.joins import lookup_join

SOURCE_WEIGHTS = (5, 2, 1)
PILOT_BUDGET = 0.1
SEQUENCE_TOKENS = 1024
END_ID = 2
JUNK, READABLE, READABLE_AND_CIVIL = range(3)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's toxicity probability. Labels for 20% of the documents are held out of training."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    held_out = is_held_out(folds=5, fold=0)
    labels = (
        read_table(spark, source_dir, "labels")
        .where(~held_out)
        .select("doc_id", F.col("toxic").alias("label"))
    )
    scored = score_toxicity(docs, fit_toxicity_model(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def quality_grades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's expected quality grade and mark those likely to be readable as `kept`.

    Grades are derived from the `quality` and `toxic` labels: 0 for junk, 1 for readable, 2 for readable and
    non-toxic. Labels for 20% of the documents are held out of training.
    """
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    held_out = is_held_out(folds=5, fold=0)
    readable_grade = F.when(F.col("toxic") == 1, READABLE).when(
        F.col("toxic") == 0, READABLE_AND_CIVIL
    )
    grade = F.when(F.col("quality") == 0, JUNK).when(
        F.col("quality") == 1, readable_grade
    )
    labels = (
        read_table(spark, source_dir, "labels")
        .where(~held_out)
        .select("doc_id", grade.alias("label"))
    )
    scored = score_grades(docs, fit_grade_model(docs, labels), min_grade=READABLE)
    return scored.select(
        "doc_id",
        "kept",
        "expected_grade",
        "tail_probability",
        held_out.alias("held_out"),
    )


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove line chunks that occur earlier in the corpus from each document, and report what was removed."""
    return remove_duplicate_chunks(
        read_table(spark, source_dir, "documents").select("doc_id", "text")
    )


def language_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Identify each document's primary language and per-span languages. 25% of documents are held out of training."""
    docs = read_table(spark, source_dir, "documents").withColumn(
        "held_out", is_held_out(folds=4, fold=2)
    )
    predictions = identify_languages(
        docs, fit_language_model(docs.where("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "spans")


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document with the context-mixing model and the unigram baseline. 20% are held out of training."""
    docs = read_table(spark, source_dir, "documents")
    docs = docs.select(
        "doc_id",
        "text",
        is_held_out(folds=5, fold=1).alias("held_out"),
        document_key().alias("key"),
    )
    train_docs = docs.where("NOT held_out")
    context_scores = score_with_context_model(
        docs.select("key", "text"), fit_context_model(train_docs)
    ).dropDuplicates(["key"])
    scored = lookup_join(score_with_unigrams(docs, train_docs), context_scores, "key")
    count_cols = ("n_tokens", "n_known", "train_tokens")
    return scored.select(
        "doc_id",
        "held_out",
        *count_cols,
        "base_score",
        "score",
        "n_bytes",
        "bits_per_byte"
    )


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    pieces = tokenize_into_pieces(
        read_table(spark, source_dir, "documents"),
        get_tokenizer_path(),
        END_ID,
        SEQUENCE_TOKENS,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mix and a nested pilot mix."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text", "source")
    mixed = mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), budgets=(1.0, PILOT_BUDGET)
    )
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "targets[0] AS target",
        "copies[0] * size AS taken",
        "copies[1] * size AS pilot_taken",
    )


def exact_copy_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and map each document to the one retained for its group."""
    docs = read_table(spark, source_dir, "documents")
    digest = F.sha2(without_whitespace(text_or_empty()), 256).alias("text_sha256")
    marked = mark_exact_duplicates(docs.select("doc_id", "text", digest))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_copy_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map each document to the first in its near-duplicate cluster (Jaccard similarity >= 75% on 5-word shingles)."""
    return mark_near_duplicates(
        read_table(spark, source_dir, "documents").select("doc_id", "text")
    )


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each document's quality statistics and flag outliers within its language and source."""
    evaluated = evaluate_quality(
        read_table(spark, source_dir, "documents").select(
            "doc_id", "text", "lang", "source"
        )
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "distance")
