"""Corpus statistics for a byte-level language model: how often each byte follows each five-byte context.

The counts DataFrame has one row per distinct six-byte window. It grows with the corpus and is never pruned or
collected. Bit counts for every context order are derived from it. Contexts of three or more bytes are counted per
shard. The number of shorter contexts is bounded by the alphabet size, so they fit in a single hash table.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from shopwright.llm.arrays import Ragged, splitmix64
from shopwright.llm.tasks import (
    blocks,
    limit_arrow_batch_size,
    sum_partition_arrays,
    sanitized_text,
)

MAX_ORDER = 5
ORDERS = MAX_ORDER + 1
END_MARKER = "\n"

_SHARD_ORDER = 3
_SHORT_SLOTS = 1 << 22
_MAX_BUFFERED_WINDOWS = 3_000_000


def extract_byte_windows(texts: pa.Array) -> Ragged:
    """Pack each encoded byte (most significant) and its context into an integer. Texts are padded with end markers."""
    normalised = pc.binary_join(
        pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts))), " "
    )
    padded = Ragged.from_bytes(
        pc.binary_join_element_wise(END_MARKER * MAX_ORDER, normalised, END_MARKER, "")
    )
    stream = np.append(padded.values, np.zeros(8, np.uint8))
    is_window_start = np.ones(len(padded.values), bool)
    is_window_start[padded.offsets[1:, None] - np.arange(1, ORDERS)] = False
    windows = np.ndarray(len(is_window_start), "<i8", stream, strides=(1,))[
        is_window_start
    ]
    windows &= 256**ORDERS - 1
    return Ragged.from_lengths(windows, padded.lengths - MAX_ORDER)


def extract_window_bits(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the prefix (with a leading sentinel 1) and the value of each bit in each window's last byte."""
    prefixes = (
        (windows >> 8 * MAX_ORDER).astype(np.int32)[:, None] | 256
    ) >> np.arange(7, -1, -1, dtype=np.int32)
    return prefixes >> 1, (prefixes & 1).astype(bool)


def count_windows(docs: DataFrame) -> DataFrame:
    """Return each distinct `window` with its occurrence count, `uses`. Counts are pre-aggregated within each task."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for block in blocks(batches):
            buffer.append(
                np.unique(
                    extract_byte_windows(block["text"]).values, return_counts=True
                )
            )
            if sum(len(windows) for windows, _ in buffer) >= _MAX_BUFFERED_WINDOWS:
                buffer = [_merge_window_counts(buffer)]
                if 2 * len(buffer[0][0]) >= _MAX_BUFFERED_WINDOWS:
                    yield from pa.table(buffer.pop(), ["window", "uses"]).to_batches(
                        1 << 16
                    )
        if buffer:
            yield from pa.table(
                _merge_window_counts(buffer), ["window", "uses"]
            ).to_batches(1 << 16)

    partial_counts = (
        limit_arrow_batch_size(docs)
        .select(sanitized_text())
        .mapInArrow(count_partition, "window long, uses long")
    )
    return partial_counts.groupBy("window").agg(F.sum("uses").alias("uses"))


def count_short_contexts(counts: DataFrame) -> np.ndarray:
    """Count the 0 and 1 bits that follow the short contexts shared by all shards, in a 32 MB hash table."""

    def accumulate_counts(table: np.ndarray, batches: Iterator[pa.RecordBatch]) -> None:
        for batch in batches:
            windows = batch["window"].to_numpy()
            weights = np.repeat(batch["uses"].to_numpy(), 8)
            for order in range(_SHARD_ORDER):
                indices = (
                    2 * (_context_hashes(windows, order) % _SHORT_SLOTS)
                    + extract_window_bits(windows)[1]
                )
                np.add.at(table.ravel(), indices.ravel(), weights)

    suffix = (
        F.col("window").bitwiseAND(-(256 ** (ORDERS - _SHARD_ORDER))).alias("window")
    )
    suffix_counts = counts.groupBy(suffix).agg(F.sum("uses").alias("uses"))
    return sum_partition_arrays(
        suffix_counts, (_SHORT_SLOTS, 2), np.int64, accumulate_counts
    ).astype(np.float32)


def group_by_shard(counts: DataFrame, windows_per_shard: int) -> GroupedData:
    """Hash-partition `counts` by three-byte context into shards of about `windows_per_shard` rows.

    Skew is bounded: however frequent a context is, its windows can differ only in the other three bytes.
    """
    context = F.shiftright("window", 8 * (MAX_ORDER - _SHARD_ORDER)).bitwiseAND(
        256**_SHARD_ORDER - 1
    )
    n_shards = counts.count() // windows_per_shard + 1
    return counts.withColumn(
        "shard", F.pmod(F.xxhash64(context), F.lit(n_shards))
    ).groupBy("shard")


def compute_bit_counts(
    short_counts: np.ndarray,
    windows: np.ndarray,
    frequencies: np.ndarray,
    row_indices: np.ndarray,
) -> np.ndarray:
    """Return the 0 and 1 counts for the context of each bit in a shard's selected rows, by order, row and bit."""
    bit_counts = np.empty((ORDERS, len(row_indices), 8, 2), np.float32)
    for order in range(_SHARD_ORDER):
        bit_counts[order] = short_counts.take(
            _context_hashes(windows[row_indices], order) % _SHORT_SLOTS, axis=0
        )
    bits = extract_window_bits(windows)[1]
    weights = np.repeat(frequencies.astype(np.float64), 8)
    for order in range(_SHARD_ORDER, ORDERS):
        contexts = pa.array(_context_hashes(windows, order).ravel()).dictionary_encode()
        context_ids = contexts.indices.to_numpy().reshape(-1, 8)
        table = np.bincount(
            (2 * context_ids + bits).ravel(), weights, 2 * len(contexts.dictionary)
        )
        bit_counts[order] = table.reshape(-1, 2).take(context_ids[row_indices], axis=0)
    return bit_counts


def _context_hashes(windows: np.ndarray, order: int) -> np.ndarray:
    """For each bit of each window's last byte, return a 64-bit hash of its prefix and the previous `order` bytes."""
    history = (windows & (256**MAX_ORDER - 1)) >> 8 * (MAX_ORDER - order)
    return (
        splitmix64(history * ORDERS + order).view(np.int64)[:, None]
        + extract_window_bits(windows)[0]
    )


def _merge_window_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    windows, frequencies = map(np.concatenate, zip(*partial_counts, strict=True))
    sort_order = np.argsort(windows, kind="stable")
    group_starts = np.flatnonzero(np.diff(windows[sort_order], prepend=-1))
    return windows[sort_order[group_starts]], np.add.reduceat(
        frequencies[sort_order], group_starts
    )
