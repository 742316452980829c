"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shopwright.llm import near_copies
from shopwright.llm.near_copies import (
    drop_near_duplicates,
    mark_near_duplicates,
    compute_match_threshold,
)
from shopwright.llm.shingles import build_shingle_sets, compute_minhash_signatures
from tests.llm.support import assert_extra_columns_preserved, generate_text, words
from tests.support.algorithms import components
from tests.support.inspect import multiset, final_plan, collect_rows


def plain_set(text):
    tokens = words(text.encode().lower().decode())
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    }


def reference_near_duplicate_groups(texts):
    sets = list(map(plain_set, texts))
    pairs = combinations(range(len(sets)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    roots = {member: min(group) for group in components(edges) for member in group}
    return multiset(
        *(
            (n, len(shingles), roots.get(n, n), roots.get(n, n) == n)
            for n, shingles in enumerate(sets)
        )
    )


def apply_random_edits(rng, text, n_edits):
    tokens = words(text)
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = f"new{rng.random()}"
    return " ".join(tokens)


def test_groups_match_brute_force_with_small_blocks(texts):
    rng = random.Random(2)
    tokens = words(generate_text(1, 700))
    overlapping = [" ".join(tokens[start : start + 74]) for start in range(0, 600, 10)]
    edited = [
        apply_random_edits(rng, generate_text(2, 120), rng.randint(1, 4))
        for _ in range(120)
    ]
    boilerplate = [
        f"{generate_text(3, 70)} {generate_text(seed, rng.randint(9, 30))}"
        for seed in range(100, 180)
    ]
    inputs = [
        *overlapping,
        *edited,
        *boilerplate,
        "One two",
        "one  TWO",
        "one two three",
        "É",
        "é",
        "",
        " ",
    ]
    rng.shuffle(inputs)
    assert collect_rows(
        mark_near_duplicates(texts(*inputs), block_shingles=500)
    ) == reference_near_duplicate_groups(inputs)


def test_similarity_threshold_is_inclusive(texts):
    tokens = words(generate_text(4, 104))
    inputs = [" ".join(tokens), " ".join(tokens[:79]), " ".join(tokens[26:])]
    assert collect_rows(mark_near_duplicates(texts(*inputs))) == multiset(
        (0, 100, 0, True), (1, 75, 0, False), (2, 74, 2, True)
    )


@pytest.mark.parametrize("edits", [1, 4], ids=["alike", "alike only to their original"])
def test_large_near_duplicate_group_scales_linearly(texts, monkeypatch, edits):
    remaining_tiles = near_copies._remaining_tiles
    assignment_counts = []

    def spy_remaining_tiles(state):
        assignments = remaining_tiles(state)
        assignment_counts.append(assignments.count())
        return assignments

    monkeypatch.setattr(near_copies, "_remaining_tiles", spy_remaining_tiles)
    rng = random.Random(3)
    original = generate_text(5, 150)
    docs = texts(
        apply_random_edits(rng, original, 8),
        *(apply_random_edits(rng, original, edits) for _ in range(3000)),
        original,
    )
    assert collect_rows(
        mark_near_duplicates(docs, block_shingles=5000).where("kept"), "doc_id"
    ) == multiset((0,), (1,))
    assert assignment_counts[0] < 2 * 3000


def test_minhash_collision_rate_matches_threshold_assumptions():
    token_lists = [words(generate_text(seed, 104)) for seed in range(2000)]
    sets = build_shingle_sets(
        pa.array(
            [" ".join(tokens[:count]) for tokens in token_lists for count in (104, 79)]
        ),
        5,
    )
    signatures = compute_minhash_signatures(sets, 64).values.reshape(-1, 2, 64)
    matches = (signatures[:, 0] == signatures[:, 1]).sum(axis=1)
    np.testing.assert_allclose([matches.mean(), matches.var()], [48, 12], rtol=0.1)
    assert matches.min() >= compute_match_threshold(64, 0.75, 1e-6) == 30


def test_blank_texts_never_match_and_identical_rows_are_deduplicated(odd_docs):
    marked = mark_near_duplicates(odd_docs)
    retained_rows = [(doc_id, doc_id, True) for doc_id in (1, 2, 3, 4, 5, 7, None)]
    assert collect_rows(marked, "doc_id", "component_id", "kept") == multiset(
        *retained_rows, (5, 5, False)
    )
    assert_extra_columns_preserved(marked.toPandas(), "kept")
    assert collect_rows(drop_near_duplicates(odd_docs)) == collect_rows(
        odd_docs.distinct()
    )


def test_empty_input_returns_no_rows(texts):
    assert mark_near_duplicates(texts()).isEmpty()


def test_full_shingle_sets_use_one_python_worker_per_task(texts, frame):
    docs = texts(generate_text(1, 20)).selectExpr("text", "doc_id AS probe")
    digest = near_copies.compute_set_digests(
        build_shingle_sets(pa.array([generate_text(1, 20)]), 5)
    )[0].as_py()
    schema = "node BIGINT, probe BIGINT, digest BINARY, prefix ARRAY<BIGINT>, signature ARRAY<BIGINT>"
    result = near_copies._with_shingles(
        frame(schema, (7, 0, digest, [1], [2])), docs, 5
    )
    assert final_plan(result).count("ArrowEvalPython") == 1
    assert [row.node for row in result.collect()] == [7]
