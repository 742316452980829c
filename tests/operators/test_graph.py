"""Test graph algorithms against reference implementations on topologies that stress convergence."""

import random
from collections import Counter

import numpy as np
import pytest

from shopwright.operators.graph import connected_components, page_rank
from shopwright.operators.markov import compute_win_probability_without_return
from tests.support import algorithms


def test_connected_components_on_chain_star_and_random_edges(frame):
    rng = random.Random(3)
    chain = [(node, node + 1) for node in range(300)]
    star = [(1000, leaf) for leaf in range(1001, 1200)]
    random_edges = [tuple(rng.sample(range(2000, 2100), 2)) for _ in range(50)] * 2
    edges = chain + star + random_edges
    result = connected_components(
        frame("a BIGINT, b BIGINT", *edges, (5000, 5000), (5001, None))
    ).toPandas()
    assert result.node.is_unique
    assert {
        frozenset(nodes) for _, nodes in result.groupby("component").node
    } == algorithms.components(edges)


@pytest.mark.parametrize(
    "weights",
    [
        pytest.param(
            {("a", "b"): 3, ("a", "a"): 1, ("b", "c"): 1, ("b", "a"): 2, ("d", "d"): 9},
            id="loops",
        ),
        pytest.param({}, id="no links"),
    ],
)
def test_page_rank_matches_exact_solution(frame, weights):
    nodes = list("abcde")
    edges = frame(
        "source STRING, target STRING, weight BIGINT",
        *((*pair, n) for pair, n in weights.items()),
    )
    scores = page_rank(frame("node STRING", *((node,) for node in nodes)), edges)
    assert dict(scores.collect()) == pytest.approx(
        algorithms.page_rank(nodes, Counter(weights)), rel=1e-7
    )


def test_page_rank_raises_when_not_converged(frame):
    edges = frame(
        "source STRING, target STRING, weight BIGINT",
        ("a", "b", 1),
        ("b", "c", 1),
        ("c", "b", 1),
    )
    with pytest.raises(RuntimeError, match="not converged"):
        page_rank(frame("node STRING", ("a",), ("b",), ("c",)), edges, max_steps=10)


def test_win_probability_without_return_for_600_states(frame):
    rng = np.random.default_rng(1)
    transition_matrix = rng.random((600, 600)) * (rng.random((600, 600)) < 0.02)
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True) + 0.01
    win_probs = (1 - transition_matrix.sum(axis=1)) * rng.random(600)
    transitions = [
        (str(a), str(b), transition_matrix[a, b])
        for a, b in np.argwhere(transition_matrix)
    ]
    transitions += [(str(a), None, win_prob) for a, win_prob in enumerate(win_probs)]
    expected_visits = np.linalg.inv(np.eye(600) - transition_matrix)
    expected = {
        str(a): value
        for a, value in enumerate(
            expected_visits @ win_probs / expected_visits.diagonal()
        )
    }
    result = compute_win_probability_without_return(
        frame("state STRING, next_state STRING, chance DOUBLE", *transitions)
    )
    assert dict(result.collect()) == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize("block_states", [256, 1])
def test_win_probability_without_return_for_small_chain(frame, block_states):
    transitions = frame(
        "state STRING, next_state STRING, chance DOUBLE",
        *(("a", "a", 0.1), ("a", "b", 0.5), ("a", None, 0.2)),
        *(("b", "a", 0.3), ("b", "b", 0.1), ("b", None, 0.0)),
        ("c", None, 1.0),
    )
    expected = {"a": 0.2, "b": 0.3 * 0.2 / (1 - 0.1), "c": 1.0}
    assert dict(
        compute_win_probability_without_return(transitions, block_states).collect()
    ) == pytest.approx(expected)
