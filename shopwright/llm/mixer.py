"""Online context mixing of bit predictions from several context orders.

The mixer computes a weighted sum of logits, with the weight set gated by the counts of the highest-order contexts.
An adaptive probability map (APM) then refines the result.
"""

from dataclasses import dataclass

import numpy as np

from shopwright.llm.byte_windows import ORDERS, extract_window_bits
from shopwright.llm.linear import sigmoid

_PRIOR_COUNT = 0.2
_GATING_ORDERS, _CONFIDENCE_LEVELS = 3, 6
_GATES = _CONFIDENCE_LEVELS**_GATING_ORDERS
_MAX_LOGIT = 12
_KNOTS = 2 * _MAX_LOGIT + 2


@dataclass
class Mixer:
    """Gated mixing weights and APM corrections, each with its accumulated loss curvature."""

    weights: np.ndarray
    weight_curvature: np.ndarray
    corrections: np.ndarray
    correction_curvature: np.ndarray

    @classmethod
    def untrained(cls) -> "Mixer":
        """Create a mixer with uniform weights and zero corrections."""
        curvature = np.tile(100 * np.eye(ORDERS), (_GATES, 1, 1))
        weights = np.full((_GATES, ORDERS), 1 / ORDERS)
        return cls(
            weights, curvature, np.zeros(256 * _KNOTS), np.full(256 * _KNOTS, 20.0)
        )

    @classmethod
    def from_votes(cls, summed_params: np.ndarray) -> "Mixer":
        """Build the curvature-weighted average of several mixers from the sum of their `votes` vectors."""
        split_indices = np.cumsum([_GATES * ORDERS, _GATES * ORDERS**2, 256 * _KNOTS])
        weights, curvature, corrections, correction_curvature = np.split(
            summed_params, split_indices
        )
        curvature = curvature.reshape(_GATES, ORDERS, ORDERS)
        weights = np.linalg.solve(curvature, weights.reshape(_GATES, ORDERS, 1))[..., 0]
        return cls(
            weights, curvature, corrections / correction_curvature, correction_curvature
        )

    def votes(self) -> np.ndarray:
        """Flatten the curvature-weighted parameters and curvatures into a vector that can be summed across tasks."""
        weights = (
            self.weight_curvature @ self.weights[..., None],
            self.weight_curvature,
        )
        corrections = (
            self.correction_curvature * self.corrections,
            self.correction_curvature,
        )
        return np.concatenate([part.ravel() for part in (*weights, *corrections)])

    def code(
        self,
        bit_counts: np.ndarray,
        windows: np.ndarray,
        frequencies: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the code length in bits of each window's last byte, given counts from `compute_bit_counts`.

        If `frequencies` is provided, also update the model, using them as sample weights.
        """
        nodes, bits = (part.ravel() for part in extract_window_bits(windows))
        zeros, ones = (bit_counts[..., bit].reshape(ORDERS, -1) for bit in (0, 1))
        if frequencies is not None:
            # Leave-one-out: the counts already include these bits, so subtract one occurrence to mimic unseen text.
            zeros, ones = zeros - ~bits, ones - bits
        inputs = np.log((ones + _PRIOR_COUNT) / (zeros + _PRIOR_COUNT))
        count_exponents = np.frexp(zeros[-_GATING_ORDERS:] + ones[-_GATING_ORDERS:])[1]
        confidence = np.minimum((count_exponents + 1) // 2, _CONFIDENCE_LEVELS - 1)
        gates = np.ravel_multi_index(confidence, (_CONFIDENCE_LEVELS,) * _GATING_ORDERS)
        mixed_logits = (
            self.weights.T.astype(np.float32).take(gates, axis=1) * inputs
        ).sum(axis=0)

        upper_weight, lower_knot = np.modf(
            np.clip(mixed_logits, -_MAX_LOGIT, _MAX_LOGIT) + _MAX_LOGIT
        )
        knots = nodes * _KNOTS + lower_knot.astype(np.int32) + np.array([[0], [1]])
        knot_weights = np.stack([1 - upper_weight, upper_weight])
        refined_logits = mixed_logits + (
            self.corrections.astype(np.float32)[knots] * knot_weights
        ).sum(axis=0)
        if frequencies is not None:
            frequencies = np.repeat(frequencies.astype(np.float32), 8)
            self._adapt_weights(
                inputs,
                gates,
                *_log_likelihood_derivatives(mixed_logits, bits, frequencies)
            )
            self._adapt_corrections(
                knots,
                knot_weights,
                *_log_likelihood_derivatives(refined_logits, bits, frequencies)
            )
        error_logits = np.where(bits, -refined_logits, refined_logits)
        nats = np.maximum(error_logits, 0) + np.log1p(np.exp(-np.abs(error_logits)))
        return nats.reshape(-1, 8).sum(axis=1, dtype=np.float64) / np.log(2)

    def _adapt_weights(
        self,
        inputs: np.ndarray,
        gates: np.ndarray,
        errors: np.ndarray,
        hessians: np.ndarray,
    ) -> None:
        """Apply one online Newton step to the weights of each gate used in the batch."""
        order = np.argsort(gates.astype(np.int16), kind="stable")
        inputs = inputs[:, order].astype(np.float64)
        errors = errors[order]
        hessians = hessians[order]
        gate_offsets = np.searchsorted(gates[order], np.arange(_GATES + 1))
        gradients = np.zeros_like(self.weights)
        for gate in np.flatnonzero(np.diff(gate_offsets)):
            gate_slice = slice(gate_offsets[gate], gate_offsets[gate + 1])
            gradients[gate] = inputs[:, gate_slice] @ errors[gate_slice]
            self.weight_curvature[gate] += (
                inputs[:, gate_slice] * hessians[gate_slice]
            ) @ inputs[:, gate_slice].T
        steps = np.linalg.solve(self.weight_curvature, gradients[..., None])[..., 0]
        self.weights += steps / np.maximum(
            1, 10 * np.abs(steps).max(axis=1, keepdims=True)
        )

    def _adapt_corrections(
        self,
        knots: np.ndarray,
        knot_weights: np.ndarray,
        errors: np.ndarray,
        hessians: np.ndarray,
    ) -> None:
        self.correction_curvature += np.bincount(
            knots.ravel(), (knot_weights * hessians).ravel(), len(self.corrections)
        )
        gradients = np.bincount(
            knots.ravel(), (knot_weights * errors).ravel(), len(self.corrections)
        )
        self.corrections += np.clip(gradients / self.correction_curvature, -0.5, 0.5)


def _log_likelihood_derivatives(
    logits: np.ndarray, bits: np.ndarray, frequencies: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and negated second derivatives of the log-likelihood with respect to each logit."""
    probabilities = sigmoid(logits)
    return frequencies * (bits - probabilities), frequencies * probabilities * (
        1 - probabilities
    )
