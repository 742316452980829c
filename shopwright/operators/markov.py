"""Absorption probabilities of a Markov chain with two absorbing states: win and loss."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.operators.joins import lookup_join
from shopwright.operators.ordered import number_rows
from shopwright.session import checkpoint


def compute_win_probability_without_return(
    transitions: DataFrame, block_size: int = 256
) -> DataFrame:
    """Compute the probability (`chance`) of reaching a win from each `state` without revisiting that state.

    `transitions` has one row per (`state`, `next_state`) with its `chance`; states are strings. A null
    `next_state` denotes a win, and every state must have such a row. Any remaining probability is a loss.
    The chain must be absorbing. The result is exact: a state's win probability divided by its expected
    visits to itself. Both come from the fundamental matrix, computed by distributed block inversion.
    """
    direct_wins = transitions.where(F.col("next_state").isNull()).selectExpr(
        "state", "chance AS wins"
    )
    states = checkpoint(
        number_rows(direct_wins, [], ["state"], "number").withColumn(
            "number", F.col("number") - 1
        )
    )
    entries = lookup_join(
        transitions, states.selectExpr("state", "number AS row"), "state", "inner"
    )
    entries = lookup_join(
        entries,
        states.selectExpr("state AS next_state", "number AS column"),
        "next_state",
        "inner",
    )
    visits = _compute_expected_visits(
        entries, -(-states.count() // block_size), block_size
    )
    win_prob = F.sum(F.col("visits") * F.col("wins")) / F.sum(
        F.when(F.col("row") == F.col("column"), F.col("visits"))
    )
    reachable_states = lookup_join(
        visits, states.withColumnRenamed("number", "column"), "column", "inner"
    )
    probabilities = reachable_states.groupBy(F.col("row").alias("number")).agg(
        win_prob.alias("chance")
    )
    return states.join(probabilities, "number").select("state", "chance")


def _compute_expected_visits(
    transitions: DataFrame, num_blocks: int, block_size: int
) -> DataFrame:
    """Compute the fundamental matrix (I - Q)^-1 by block Gauss-Jordan elimination, with `num_blocks` per dimension."""
    schema = "i long, j long, cells array<double>"

    def build_block(key: tuple, entries: pd.DataFrame) -> pd.DataFrame:
        block = np.eye(block_size) * (key[0] == key[1])
        np.subtract.at(
            block,
            (entries["row"] % block_size, entries["column"] % block_size),
            entries["chance"].to_numpy(),
        )
        return pd.DataFrame([(*key, block.ravel())], columns=["i", "j", "cells"])

    def eliminate_block(key: tuple, input_blocks: pd.DataFrame) -> pd.DataFrame:
        i, j, k = key
        blocks = {
            (row.i, row.j): np.reshape(row.cells, (block_size, block_size))
            for row in input_blocks.itertuples()
        }
        scaled = np.linalg.solve(
            blocks[k, k], np.eye(block_size) if j == k else blocks[k, j]
        )
        block = scaled if i == k else blocks[i, j] * (j != k) - blocks[i, k] @ scaled
        return pd.DataFrame([(i, j, block.ravel())], columns=["i", "j", "cells"])

    placeholders = transitions.sparkSession.range(num_blocks**2).selectExpr(
        f"id DIV {num_blocks} * {block_size} AS row",
        f"id % {num_blocks} * {block_size} AS column",
        "0D AS chance",
    )
    entries = placeholders.union(transitions.select(*placeholders.columns)).selectExpr(
        "*", f"row DIV {block_size} i", f"column DIV {block_size} j"
    )
    matrix = entries.groupBy("i", "j").applyInPandas(build_block, schema)
    for pivot in range(num_blocks):
        # Each block feeds its own update. Pivot-column blocks also feed their row, and pivot-row blocks their column.
        to_i, to_j = (
            F.expr(
                f"explode(if({axis} = {pivot}, sequence(0L, {num_blocks - 1}), array({axis})))"
            )
            for axis in "ij"
        )
        replicated_df = (
            matrix.withColumn("to_i", to_i)
            .withColumn("to_j", to_j)
            .withColumn("k", F.lit(pivot))
        )
        matrix = checkpoint(
            replicated_df.groupBy("to_i", "to_j", "k").applyInPandas(
                eliminate_block, schema
            )
        )
    cells = matrix.select(
        "i", "j", F.posexplode("cells").alias("place", "visits")
    ).where("visits <> 0")
    return cells.selectExpr(
        f"i * {block_size} + place DIV {block_size} AS row",
        f"j * {block_size} + place % {block_size} AS column",
        "visits",
    )
