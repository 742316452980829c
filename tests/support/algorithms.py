"""In-memory reference implementations of the iterative algorithms."""

from collections import Counter
from collections.abc import Hashable, Iterable

import numpy as np


def components(edges: Iterable[tuple[Hashable, Hashable]]) -> set[frozenset]:
    """Return the connected components of an undirected graph as sets of nodes."""
    component_by_node: dict[Hashable, frozenset] = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def page_rank(nodes: list, weights: Counter, damping: float = 0.85) -> dict:
    """Compute exact PageRank scores from the dense transition matrix."""
    transitions = np.array(
        [[weights[source, target] for target in nodes] for source in nodes], dtype=float
    )
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damping * transitions.T,
        np.full(len(nodes), (1 - damping) / len(nodes)),
    )
    return dict(zip(nodes, scores, strict=True))


def conversion_probability(
    transition_counts: Counter,
    start: Hashable,
    conversion: Hashable,
    removed: Hashable = None,
) -> float:
    """Return the probability that a Markov chain reaches `conversion` from `start` without entering `removed`."""
    states = list({source for source, _ in transition_counts})
    totals = np.array(
        [
            sum(n for (source, _), n in transition_counts.items() if source == state)
            for state in states
        ]
    )
    transitions = (
        np.array(
            [[transition_counts[a, b] * (b != removed) for b in states] for a in states]
        )
        / totals[:, None]
    )
    direct_conversion_probs = (
        np.array([transition_counts[state, conversion] for state in states]) / totals
    )
    return np.linalg.solve(np.eye(len(states)) - transitions, direct_conversion_probs)[
        states.index(start)
    ]
