"""Baseline unigram language model with exact word counts and add-one-half smoothing."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.llm.arrays import split_words
from shopwright.llm.corpus import pack_row, unpack_row
from shopwright.llm.tasks import (
    map_text_batches,
    blocks,
    limit_arrow_batch_size,
    sanitized_text,
)
from shopwright.operators.joins import lookup_join
from shopwright.session import checkpoint, materialize

_MAX_BUFFERED_WORDS = 1_000_000


def count_words(docs: DataFrame) -> DataFrame:
    """Return the `count` of each ASCII-lowercased `word` in `docs`, pre-aggregating within each partition."""

    def merge_counts(chunks: list[pa.StructArray]) -> list[pa.RecordBatch]:
        grouped = pa.Table.from_struct_array(pa.chunked_array(chunks)).group_by(
            "values", use_threads=False
        )
        sums = grouped.aggregate([("counts", "sum")])
        return pa.table(
            {"word": sums["values"], "count": sums["counts_sum"]}
        ).to_batches(1 << 16)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for block in blocks(batches):
            buffer.append(
                pc.ascii_split_whitespace(pc.ascii_lower(block["text"]))
                .flatten()
                .value_counts()
            )
            if sum(map(len, buffer)) >= _MAX_BUFFERED_WORDS:
                yield from merge_counts(buffer)
                buffer = []
        if buffer:
            yield from merge_counts(buffer)

    partial_counts = (
        limit_arrow_batch_size(docs)
        .select(sanitized_text())
        .mapInArrow(count_partition, "word string, count long")
    )
    return (
        partial_counts.where(F.col("word") != "")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def score_with_unigrams(
    docs: DataFrame, train_docs: DataFrame, broadcast_bytes: int = 8 << 20
) -> DataFrame:
    """Replace `text` with `n_tokens`, `n_known` (tokens seen in `train_docs`), `train_tokens` and `base_score`.

    Tokens are a text's words plus one end-of-sequence (EOS) token, so null or blank text has only EOS. The score is
    the sum of log10((c + 0.5) / (N + 0.5 (V + 1))) over the tokens, where c is the token's training count, N the total
    number of training tokens and V the vocabulary size. Duplicate rows each count in training and get the same score.
    The most frequent words, up to `broadcast_bytes`, are broadcast and looked up during the scan; only the rest need
    a shuffle join. The result does not depend on this limit.
    """
    vocabulary = materialize(count_words(train_docs))
    freq_bucket = F.floor(F.log2("count") * 4)
    bucket_stats = (
        vocabulary.groupBy(freq_bucket)
        .agg(F.count("*"), F.sum("count"), F.sum(F.octet_length("word") + 12))
        .collect()
    )
    bucket_stats = np.array(sorted(bucket_stats, reverse=True), np.int64).reshape(-1, 4)
    eos_count = train_docs.count()
    vocab_size = int(bucket_stats[:, 1].sum()) + (eos_count > 0)
    n_train_tokens = int(bucket_stats[:, 2].sum()) + eos_count
    cutoff_bucket = bucket_stats[
        np.cumsum(bucket_stats[:, 3]) > broadcast_bytes, 0
    ].max(initial=-1)
    frequent_words = docs.sparkSession.sparkContext.broadcast(
        vocabulary.where(freq_bucket > int(cutoff_bucket)).toArrow()
    )

    def score_frequent_words(texts: pa.Array) -> tuple:
        words, batch_vocab = split_words(pc.ascii_lower(texts))
        counts = (
            frequent_words.value["count"]
            .take(pc.index_in(batch_vocab, frequent_words.value["word"]))
            .fill_null(0)
            .to_numpy()
        )
        rare_ids = words.where(counts[words.values] == 0)
        log_counts = np.where(counts > 0, np.log10(counts + 0.5), 0)
        rare_words = pa.ListArray.from_arrays(
            pa.array(rare_ids.offsets, pa.int32()), batch_vocab.take(rare_ids.values)
        )
        return (
            words.lengths,
            words.lengths - rare_ids.lengths,
            words.sums(log_counts[words.values]),
            rare_words,
        )

    schema = "words long, known long, logs double, rare array<string>"
    partial_scores = map_text_batches(
        docs.select(pack_row(docs, "text"), "text"), schema, score_frequent_words
    ).drop("text")
    partial_scores = checkpoint(
        partial_scores.withColumn("serial", F.monotonically_increasing_id())
    )
    rare_by_doc = lookup_join(
        partial_scores.select("serial", F.explode("rare").alias("word")),
        vocabulary,
        "word",
    ).groupBy("serial")
    rare_log_sum = F.sum(F.log10(F.zeroifnull("count") + 0.5))
    rare_by_doc = rare_by_doc.agg(
        F.count("count").alias("rare_known"), rare_log_sum.alias("rare_logs")
    )
    n_tokens = F.col("words") + 1
    log_count_sum = (
        F.col("logs") + F.zeroifnull("rare_logs") + math.log10(eos_count + 0.5)
    )
    return unpack_row(
        partial_scores.join(rare_by_doc, "serial", "left"),
        n_tokens=n_tokens,
        n_known=F.col("known") + F.zeroifnull("rare_known") + int(eos_count > 0),
        train_tokens=F.lit(n_train_tokens).cast("long"),
        base_score=log_count_sum
        - n_tokens * math.log10(n_train_tokens + 0.5 * (vocab_size + 1)),
    )
