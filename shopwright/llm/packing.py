"""Packs document pieces into training sequences using a plan computed from their length histogram."""

from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwright.llm.corpus import pack_row, unpack_row
from shopwright.llm.patterns import Pattern, plan_patterns
from shopwright.operators.ordered import number_rows
from shopwright.session import create_local_dataframe, materialize


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and an `offset`. Sequences have no gaps and fit within `capacity`.

    Requires `doc_id`, a `piece` number and a `length` from 1 to `capacity`. Only the length histogram is collected to
    the driver. The plan numbers the slots for each length, and the n-th piece of that length, ordered by id and piece
    number, fills the n-th slot. Ranking stays distributed even when lengths are skewed. Duplicate rows each get a slot.
    """
    materialized = materialize(
        pieces.select(
            pack_row(pieces), F.monotonically_increasing_id().alias("serial")
        ),
        "zstd",
    )
    metadata = materialized.select("serial", "row.length", "row.doc_id", "row.piece")
    histogram = np.zeros(capacity + 1, np.int64)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    for length, count in metadata.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(
                f"{count} pieces do not have a length from 1 to {capacity}"
            )
        histogram[length] = count

    # The plan has at most a few patterns per length, so the broadcast size is bounded by the capacity.
    ranges = F.broadcast(
        _build_placement_ranges(pieces.sparkSession, plan_patterns(histogram))
    )
    ranked = number_rows(metadata, ["length"], ["doc_id", "piece", "serial"], "rank")
    placements = (
        ranked.join(ranges, "length")
        .where("rank BETWEEN first_rank AND last_rank")
        .selectExpr(
            "serial",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )
    packed_pieces = materialized.join(placements.hint("shuffle_hash"), "serial")
    return unpack_row(
        packed_pieces, sequence_id=F.col("sequence_id"), offset=F.col("offset")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its concatenated `ids`, plus `doc_ids` and `offsets` for attention masks."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _build_placement_ranges(spark: SparkSession, plan: Counter[Pattern]) -> DataFrame:
    """Return one row per pattern and length, with its range of piece ranks and its starting sequence and offset."""
    ranges = []
    n_assigned = defaultdict(int)
    first_sequence = 0
    for pattern, repeats in sorted(plan.items()):
        offset = 0
        for length, count in Counter(pattern).items():
            ranges.append(
                (
                    length,
                    n_assigned[length] + 1,
                    n_assigned[length] + count * repeats,
                    count,
                    first_sequence,
                    offset,
                )
            )
            n_assigned[length] += count * repeats
            offset += count * length
        first_sequence += repeats
    columns = (
        "length",
        "first_rank",
        "last_rank",
        "per_sequence",
        "first_sequence",
        "first_offset",
    )
    return create_local_dataframe(
        spark, ranges, ", ".join(f"{name} long" for name in columns)
    )
