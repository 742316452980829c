"""Test the context-mixing language model and its unigram baseline."""

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from shopwright.llm.arrays import HashTable
from shopwright.llm.byte_windows import (
    compute_bit_counts,
    count_windows,
    group_by_shard,
)
from shopwright.llm.context_mixing import fit_context_model, score_with_context_model
from shopwright.llm.mixer import Mixer
from shopwright.llm.unigrams import score_with_unigrams
from shopwright.session import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    index_by_id,
    generate_text,
    words,
)

TRAINING_TEXTS = [f"{generate_text(seed, 200)} red fox blue owl" for seed in range(100)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_context_model(
        create_local_dataframe(
            spark, [(text,) for text in TRAINING_TEXTS], "text STRING"
        )
    )


def extract_byte_ngrams(text):
    encoded = f"\n\n\n\n\n{text}\n".encode()
    return [encoded[start : start + 6] for start in range(len(encoded) - 5)]


def get_ngram_bit_counts(model, ngrams):
    """Return the model's bit counts for six-byte n-grams, and the n-grams encoded as integer windows."""
    window_counts = model.counts.toPandas()
    query_windows = np.array([int.from_bytes(ngram, "little") for ngram in ngrams])
    windows = np.append(query_windows, window_counts.window)
    counts = np.append(np.zeros_like(query_windows), window_counts.uses)
    return (
        compute_bit_counts(
            model.short.value, windows, counts, np.arange(len(query_windows))
        ),
        query_windows,
    )


@pytest.mark.parametrize("history", [b"mo ka", b"\n\n\n\n\n", b"?!?!?"])
def test_next_byte_probabilities_sum_to_one(model, history):
    code_lengths = model.mixer.code(
        *get_ngram_bit_counts(model, [history + bytes([byte]) for byte in range(256)])
    )
    assert (2**-code_lengths).sum() == pytest.approx(1, abs=1e-5)


def test_bit_counts_match_naive_counts_for_every_context_order(model):
    def get_bit_contexts(ngram, order):
        return [
            (ngram[5 - order : 5], f"{ngram[5]:08b}"[: bit + 1]) for bit in range(8)
        ]

    ngrams = extract_byte_ngrams("kati red owl é")
    for order, actual_counts in enumerate(get_ngram_bit_counts(model, ngrams)[0]):
        expected_counts = Counter(
            key
            for text in TRAINING_TEXTS
            for ngram in extract_byte_ngrams(text)
            for key in get_bit_contexts(ngram, order)
        )
        keys = [
            (context, bits[:-1] + bit)
            for ngram in ngrams
            for context, bits in get_bit_contexts(ngram, order)
            for bit in "01"
        ]
        assert actual_counts.ravel().tolist() == [expected_counts[key] for key in keys]


def test_window_counts_are_exact_and_shard_count_scales(texts):
    # Random text, so almost every window is unique.
    noise = [random.Random(seed).randbytes(5000).hex() for seed in range(4)]
    small_counts = count_windows(texts(noise[0]))
    large_counts = count_windows(texts(*noise))
    expected_counts = Counter(
        int.from_bytes(ngram, "little")
        for text in noise
        for ngram in extract_byte_ngrams(text)
    )
    assert dict(large_counts.collect()) == expected_counts
    small_shard_sizes, large_shard_sizes = (
        group_by_shard(counts, 1000).count().toPandas()["count"]
        for counts in (small_counts, large_counts)
    )
    assert (
        len(large_shard_sizes) > 3 * len(small_shard_sizes)
        and large_shard_sizes.max() < 1500
    )


@pytest.mark.parametrize(
    ("broadcast_windows", "shard_windows"), [(1 << 21, 100_000), (300, 200), (0, 50)]
)
def test_score_sums_over_all_bytes_regardless_of_broadcast_limit(
    model, texts, broadcast_windows, shard_windows
):
    ngrams = extract_byte_ngrams(f"{generate_text(500, 40)} ab É")
    total_bits = model.mixer.code(*get_ngram_bit_counts(model, ngrams)).sum()
    docs = texts("other", f" {generate_text(500, 40)}\r\n\tAB É ")
    scored = index_by_id(
        score_with_context_model(
            docs, replace(model, shard_windows=shard_windows), broadcast_windows
        )
    )[1]
    assert scored[1:] == pytest.approx(
        (-total_bits * math.log10(2), len(ngrams), total_bits / len(ngrams))
    )


def test_mixer_is_independent_of_input_partitioning(model, texts):
    repartitioned_model = fit_context_model(texts(*TRAINING_TEXTS).repartition(7))
    assert repartitioned_model.mixer.votes() == pytest.approx(model.mixer.votes())


@pytest.mark.parametrize("size", [0, 1, 4096])
def test_hash_table_finds_only_inserted_keys(size):
    keys = np.random.default_rng(1).permutation(10_000)
    values, found = HashTable.of(keys[:size], keys[:size] + 1).get(keys)
    assert (found == (np.arange(len(keys)) < size)).all() and (
        values == (keys + 1) * found
    ).all()


def test_unseen_text_scores_near_entropy_and_better_than_shuffled_text(model, texts):
    unseen_text = generate_text(501, 2000)
    docs = texts(
        unseen_text,
        "".join(random.Random(1).sample(unseen_text, len(unseen_text))),
        "red fox blue owl",
        "red blue fox owl",
    )
    trained = index_by_id(score_with_context_model(docs, model))
    untrained = index_by_id(
        score_with_context_model(docs, replace(model, mixer=Mixer.untrained()))
    )
    entropy = (2 + 3.5 * math.log2(6)) / 8
    assert (
        0.98 * entropy
        < trained[0].bits_per_byte
        < min(1.1 * entropy, untrained[0].bits_per_byte)
    )
    assert trained[1].bits_per_byte > 2 * trained[0].bits_per_byte
    assert trained[2].score > trained[3].score


def test_fits_and_scores_edge_case_rows(odd_docs):
    scored = score_with_context_model(odd_docs, fit_context_model(odd_docs)).toPandas()
    assert (
        len(scored) == len(EDGE_CASE_ROWS)
        and np.isfinite(scored.score).all()
        and (scored.score < 0).all()
    )
    assert set(scored.n_bytes[scored.doc_id <= 3]) == {1}
    assert scored.score[scored.doc_id == 5].nunique() == 1
    assert_extra_columns_preserved(scored, "score")


def test_empty_training_data_gives_eight_bits_per_byte_and_empty_vocabulary(texts):
    empty_model = fit_context_model(texts())
    assert score_with_context_model(
        texts("abc"), empty_model
    ).first().bits_per_byte == pytest.approx(8)
    assert score_with_unigrams(texts("a b"), texts()).first() == (
        0,
        3,
        0,
        0,
        pytest.approx(0),
    )
    assert (
        score_with_context_model(texts(), empty_model).isEmpty()
        and score_with_unigrams(texts(), texts()).isEmpty()
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 5000])
def test_unigram_scores_are_exact_regardless_of_broadcast_limit(
    odd_docs, broadcast_bytes
):
    tokens = {doc_id: [*words(text), None] for doc_id, text, *_ in EDGE_CASE_ROWS}
    counts = Counter(tokens[1] + tokens[4])
    scored = score_with_unigrams(
        odd_docs, odd_docs.where("doc_id IN (1, 4)"), broadcast_bytes
    )
    for row in scored.collect():
        token_counts = [counts[token] for token in tokens[row.doc_id]]
        probabilities = (np.array(token_counts) + 0.5) / (
            counts.total() + 0.5 * (len(counts) + 1)
        )
        assert row[-4:] == pytest.approx(
            (
                len(token_counts),
                np.count_nonzero(token_counts),
                counts.total(),
                np.log10(probabilities).sum(),
            )
        )
    assert scored.count() == len(EDGE_CASE_ROWS)
    assert_extra_columns_preserved(scored.toPandas())
