"""Byte-level language model using online logistic context mixing, following Mahoney (2005).

A `Mixer` predicts each bit from the bit counts of six hashed contexts, the previous 0 to 5 bytes. A byte's coding cost
therefore depends only on a six-byte window, so each distinct window is processed once, regardless of its frequency.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.llm.arrays import HashTable, Ragged, splitmix64
from shopwright.llm.byte_windows import (
    compute_bit_counts,
    count_short_contexts,
    count_windows,
    group_by_shard,
    extract_byte_windows,
)
from shopwright.llm.corpus import pack_row, unpack_row
from shopwright.llm.mixer import Mixer
from shopwright.llm.tasks import map_text_batches
from shopwright.operators.joins import lookup_join
from shopwright.session import checkpoint, materialize

_WINDOWS_PER_BATCH = 1024
# Costs are fixed-point integers in this fraction of a bit, so totals do not depend on summation order.
_COST_UNIT = 2.0**-20


@dataclass(frozen=True)
class ContextModel:
    """A fitted model: materialized window `counts`, bit counts for `short` contexts, the `mixer` and the shard size."""

    counts: DataFrame
    short: Broadcast
    mixer: Mixer
    shard_windows: int


def fit_context_model(
    docs: DataFrame, windows_per_shard: int = 100_000
) -> ContextModel:
    """Fit a model on every byte of `docs` in one scan. Duplicate rows all count; empty input gives 8 bits per byte.

    Window counts are partitioned into shards of about `windows_per_shard` rows, so a larger corpus has more shards.
    Each shard trains a mixer online, predicting each batch before updating on it, and the mixers are averaged. The
    result is independent of how `docs` is partitioned.
    """
    counts = materialize(count_windows(docs))
    short_counts_bc = docs.sparkSession.sparkContext.broadcast(
        count_short_contexts(counts)
    )
    prior = Mixer.untrained().votes()

    def train_shard(shard: pa.Table) -> pa.Table:
        windows = shard["window"].to_numpy()
        frequencies = shard["uses"].to_numpy()
        row_indices = np.argsort(splitmix64(windows))
        bit_counts = compute_bit_counts(
            short_counts_bc.value, windows, frequencies, row_indices
        )
        mixer = Mixer.untrained()
        for batch in _batch_slices(len(row_indices)):
            mixer.code(
                bit_counts[:, batch],
                windows[row_indices[batch]],
                frequencies[row_indices[batch]],
            )
        return pa.table({"place": np.arange(len(prior)), "vote": mixer.votes() - prior})

    shard_updates = group_by_shard(counts, windows_per_shard).applyInArrow(
        train_shard, "place long, vote double"
    )
    indices, sums = (
        column.to_numpy()
        for column in shard_updates.groupBy("place").sum("vote").toArrow().columns
    )
    return ContextModel(
        counts,
        short_counts_bc,
        Mixer.from_votes(prior + np.bincount(indices, sums, len(prior))),
        windows_per_shard,
    )


def score_with_context_model(
    docs: DataFrame, model: ContextModel, max_broadcast_windows: int = 1 << 21
) -> DataFrame:
    """Replace each row's text with its log10 probability `score`, encoded length `n_bytes` and `bits_per_byte`.

    Text is normalised first: A to Z are lowercased, words are joined by single spaces, and an end marker is appended.
    Null or blank text is just the end marker. Scoring does not update the model, so identical texts and duplicate rows
    get the same score. Costs for up to `max_broadcast_windows` of the most frequent windows are broadcast and looked up
    during the scan. Only the remaining windows are shuffled to their shards. This limit does not affect the result.
    """
    frequent_costs_bc = docs.sparkSession.sparkContext.broadcast(
        vars(_build_frequent_cost_table(model, max_broadcast_windows))
    )

    def look_up_costs(texts: pa.Array) -> tuple:
        windows = extract_byte_windows(texts)
        costs, found = HashTable(**frequent_costs_bc.value).get(windows.values)
        rare_windows, frequencies = windows.where(~found).tally()
        return (
            windows.lengths,
            windows.sums(costs),
            rare_windows.to_lists(),
            Ragged(frequencies, rare_windows.offsets).to_lists(),
        )

    schema = "n_bytes long, cost long, window array<long>, uses array<long>"
    partial_scores = map_text_batches(
        docs.select(pack_row(docs, "text"), "text"), schema, look_up_costs
    ).drop("text")
    partial_scores = checkpoint(
        partial_scores.withColumn("serial", F.monotonically_increasing_id())
    )
    rare_windows = partial_scores.select(
        "serial", F.inline(F.arrays_zip("window", "uses"))
    )
    windows_to_score = materialize(rare_windows.select("window").distinct()).selectExpr(
        "window", "0L AS uses", "true AS wanted"
    )
    rare_costs = _compute_window_costs(
        model,
        model.counts.withColumn("wanted", F.lit(False)).unionByName(windows_to_score),
    )
    rare_costs_by_row = (
        lookup_join(rare_windows, rare_costs, "window", "inner")
        .groupBy("serial")
        .agg(F.expr("sum(uses * cost) AS rest"))
    )
    total_bits = (F.col("cost") + F.zeroifnull("rest")) * _COST_UNIT
    return unpack_row(
        partial_scores.join(rare_costs_by_row, "serial", "left"),
        score=-total_bits * math.log10(2),
        n_bytes=F.col("n_bytes"),
        bits_per_byte=total_bits / F.col("n_bytes"),
    )


def _build_frequent_cost_table(model: ContextModel, limit: int) -> HashTable:
    """Build a cost lookup table for up to `limit` of the most frequent windows, taking only whole frequency buckets."""
    bucket = F.floor(F.log2("uses") * 4)
    histogram = np.array(
        sorted(model.counts.groupBy(bucket).count().collect(), reverse=True), np.int64
    ).reshape(-1, 2)
    max_excluded_bucket = int(
        histogram[np.cumsum(histogram[:, 1]) > limit, 0].max(initial=-1)
    )
    costs = (
        _compute_window_costs(
            model, model.counts.withColumn("wanted", bucket > max_excluded_bucket)
        )
        .toArrow()
        .sort_by("used")
    )
    return HashTable.of(costs["window"].to_numpy(), costs["cost"].to_numpy())


def _compute_window_costs(model: ContextModel, counts: DataFrame) -> DataFrame:
    """Return the `cost` and training frequency (`used`) of each `window` flagged as `wanted` in `counts`."""
    short_counts_bc, mixer = model.short, model.mixer

    def score_shard(shard: pa.Table) -> pa.Table:
        windows = shard["window"].to_numpy()
        frequencies = shard["uses"].to_numpy()
        row_indices = np.flatnonzero(shard["wanted"].to_numpy())
        bit_counts = compute_bit_counts(
            short_counts_bc.value, windows, frequencies, row_indices
        )
        costs = np.zeros(len(row_indices), np.int32)
        for batch in _batch_slices(len(row_indices)):
            costs[batch] = np.rint(
                mixer.code(bit_counts[:, batch], windows[row_indices[batch]])
                / _COST_UNIT
            )
        return pa.table(
            {
                "window": windows[row_indices],
                "used": frequencies[row_indices],
                "cost": costs,
            }
        )

    return group_by_shard(counts, model.shard_windows).applyInArrow(
        score_shard, "window long, used long, cost int"
    )


def _batch_slices(n_rows: int) -> list[slice]:
    return [
        slice(start, start + _WINDOWS_PER_BATCH)
        for start in range(0, n_rows, _WINDOWS_PER_BATCH)
    ]
