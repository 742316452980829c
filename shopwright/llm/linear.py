"""Utilities shared by the two hashed-text classifiers: bounded training data sampling and an AdaGrad optimiser."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.llm.corpus import document_key
from shopwright.llm.tasks import sanitized_text
from shopwright.session import checkpoint


def sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` documents by id hash and return their full `text`, `label` and pseudorandom `rank`.

    `labels` has `doc_id` and `label`. Rows with a null in either are skipped; an id with several labels gets the maximum.
    """
    valid_labels = labels.where(F.col("label").isNotNull()).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    ranked = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .withColumn("rank", F.xxhash64("doc_id"))
    )
    sampled_labels = F.broadcast(ranked.orderBy("rank").limit(max_rows))
    grouped_texts = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .groupBy("rank", "label")
    )
    return checkpoint(
        grouped_texts.agg(F.min_by(sanitized_text(), document_key()).alias("text"))
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def minimise_with_adagrad(
    gradient_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    n_rows: int,
    rate: float,
    lowest: np.ndarray | float = -np.inf,
    steps: int = 400,
    batch_rows: int = 512,
) -> np.ndarray:
    """Run AdaGrad with `gradient_fn(params, rows)` on seeded mini-batches, clipping parameters to at least `lowest`."""
    rng = np.random.default_rng(0)
    params = initial_params
    squared_grad_sum = np.full(len(initial_params), 1e-5)
    for step in range(steps):
        grad = gradient_fn(
            params, rng.choice(n_rows, min(batch_rows, n_rows), replace=False)
        )
        squared_grad_sum += grad**2
        decay = min(1.0, 4 * (1 - step / steps))
        params = np.maximum(
            params - decay * rate * grad / np.sqrt(squared_grad_sum), lowest
        )
    return params
