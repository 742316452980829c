"""Helpers for running vectorized code in Spark tasks over size-bounded blocks of text."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from shopwright.llm.corpus import text_or_empty

BLOCK_BYTES = 2 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SLICE_CELLS = 1 << 14


def sanitized_text() -> Column:
    """Return the `text` column with nulls converted to empty strings and invalid UTF-8 replaced."""
    return F.make_valid_utf8(text_or_empty()).alias("text")


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Set the session's Arrow batch byte limit unless one is already configured, and return `df` unchanged."""
    conf = df.sparkSession.conf
    conf.set(_BATCH_BYTES_SETTING, conf.get(_BATCH_BYTES_SETTING, str(BLOCK_BYTES)))
    return df


def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split `batches` into blocks of roughly `BLOCK_BYTES` of `text`. An oversized text is never split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // BLOCK_BYTES, prepend=-1)
        )
        for start, length in zip(
            starts, np.diff(starts, append=len(batch)), strict=True
        ):
            yield batch.slice(start, length)


def map_text_batches(
    docs: DataFrame, schema: str, batch_fn: Callable[[pa.Array], Sequence]
) -> DataFrame:
    """Add the columns in `schema` without a shuffle. `batch_fn` maps a block of texts to one array per column."""
    struct_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct_type))

    def process_block(texts: pa.Array) -> pa.StructArray:
        pairs = zip(batch_fn(texts), fields, strict=True)
        return pa.StructArray.from_arrays(
            [pa.array(values).cast(field.type) for values, field in pairs],
            fields=fields,
        )

    def process_batch(texts: pa.Array) -> pa.Array:
        chunks = [
            process_block(block["text"])
            for block in blocks(
                pa.table({"text": texts.cast(pa.string())}).to_batches()
            )
        ]
        return pa.chunked_array(chunks, pa.struct(fields)).combine_chunks()

    result = F.arrow_udf(process_batch, struct_type)(sanitized_text())
    return limit_arrow_batch_size(docs).withColumns(
        {name: result[name] for name in struct_type.names}
    )


def sum_partition_arrays(
    df: DataFrame,
    shape: tuple[int, ...],
    dtype: type,
    accumulate: Callable[[np.ndarray, Iterator[pa.RecordBatch]], None],
) -> np.ndarray:
    """Build one array per partition of `df` and return their element-wise sum.

    `accumulate` updates a zero-initialized array in place from the partition's batches, which are split with `blocks`
    if `df` has a `text` column. Partial arrays are shuffled as compressed slices and summed on the executors, so the
    driver collects only one array.
    """
    size = int(np.prod(shape))
    rebatch = blocks if "text" in df.columns else iter
    schema = "start long, cells binary"

    def compress_slices(
        slices: Iterable[tuple[int, np.ndarray]],
    ) -> Iterator[pa.RecordBatch]:
        records = [
            {"start": start, "cells": pa.compress(cells, "zstd", True)}
            for start, cells in slices
            if cells.any()
        ]
        if records:
            yield pa.RecordBatch.from_pylist(records)

    def decompress_slices(
        batches: Iterable[pa.RecordBatch], slice_dtype: type
    ) -> Iterator[tuple[int, np.ndarray]]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            n_bytes = (
                min(_SLICE_CELLS, size - row["start"]) * np.dtype(slice_dtype).itemsize
            )
            yield row["start"], np.frombuffer(
                pa.decompress(row["cells"], n_bytes, "zstd"), slice_dtype
            )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        acc = np.zeros(size, dtype)
        accumulate(acc.reshape(shape), rebatch(batches))
        yield from compress_slices(
            (start, acc[start : start + _SLICE_CELLS])
            for start in range(0, size, _SLICE_CELLS)
        )

    def sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for start, cells in decompress_slices(batches, dtype):
            sums[start] = sums.get(start, 0) + cells.astype(np.float64)
        yield from compress_slices(sums.items())

    summed = (
        limit_arrow_batch_size(df)
        .mapInArrow(aggregate_partition, schema)
        .repartition("start")
        .mapInArrow(sum_slices, schema)
    )
    total = np.zeros(size)
    for start, cells in decompress_slices(summed.toArrow().to_batches(), np.float64):
        total[start : start + len(cells)] = cells
    return total.reshape(shape)
