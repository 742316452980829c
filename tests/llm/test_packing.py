"""Test tokenization, packing plans, and the round trip between texts and packed sequences."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shopwright.llm import queries
from shopwright.llm.corpus import read_table
from shopwright.llm.packing import assemble_sequences, pack_pieces
from shopwright.llm.patterns import (
    pack_best_fit_decreasing,
    fit_repeat_counts,
    enumerate_full_patterns,
    plan_patterns,
)
from shopwright.llm.tokens import Encoder, tokenize_into_pieces, get_tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS


def reference_tokenizer(name="byte_bpe_50k.json"):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_word_encoding_matches_full_text_encoding(name):
    rng = random.Random(1)
    encoder = Encoder(get_tokenizer_path(name).read_text())
    tokenize = reference_tokenizer(name)
    parts = [
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "\xa0",
        " ",
        "\x1c",
        "\x00",
        "'s",
        "'",
        "a",
        "the",
        "é",
        "7",
        "!",
        "🙂",
    ]
    for _ in range(5):
        inputs = [
            "".join(rng.choices([*parts, "<|endoftext|>"], k=rng.randint(0, 12)))
            for _ in range(1000)
        ]
        assert encoder.encode(pa.array(inputs)).to_lists().to_pylist() == list(
            map(tokenize, inputs)
        )
    assert encoder.encode(pa.array(["", ""])).to_lists().to_pylist() == [[], []]


@pytest.mark.parametrize("seed", range(4))
def test_repeat_counts_meet_optimality_conditions_and_plan_covers_all_pieces(seed):
    histogram = np.append(
        0, np.random.default_rng(seed).integers(0, 10 ** (1 + 3 * seed), 48)
    )
    patterns = enumerate_full_patterns(histogram > 0)
    matrix = np.stack(
        [np.bincount(pattern, minlength=49)[1:] for pattern in patterns], axis=1
    )
    repeats = fit_repeat_counts(patterns, histogram)
    neg_gradient = matrix.T @ (histogram[1:] - matrix @ repeats) / histogram.max()
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 1e-3
        and np.abs(neg_gradient[repeats > 0]).max() < 1e-6
    )
    plan = plan_patterns(histogram)
    assert max(map(sum, plan)) <= 48
    assert list(
        sum(
            count * np.bincount(pattern, minlength=49)
            for pattern, count in plan.items()
        )
    ) == list(histogram)


def test_pattern_packing_uses_fewer_sequences_than_best_fit():
    histogram = np.bincount([4] * 600 + [3] * 1200, minlength=11)
    assert plan_patterns(histogram) == {(4, 3, 3): 600}
    assert pack_best_fit_decreasing(histogram).total() == 700


def test_sequences_preserve_tokens_of_edge_case_rows(odd_docs):
    tokenize = reference_tokenizer()
    expected = Counter()
    actual = Counter()
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        ids = [*tokenize(text), 2]
        expected.update(
            (doc_id, *ids[max(end - 64, 0) : end]) for end in range(len(ids), 0, -64)
        )
    packed = pack_pieces(
        tokenize_into_pieces(odd_docs, get_tokenizer_path(), 2, 64).selectExpr(
            "*", "'own' AS serial"
        ),
        64,
    )
    for sequence in assemble_sequences(packed.where("serial = 'own'")).collect():
        ids = np.frombuffer(sequence.ids, "<u4")
        assert len(ids) <= 64
        pieces = zip(sequence.doc_ids, np.split(ids, sequence.offsets[1:]), strict=True)
        actual.update((doc_id, *piece_tokens) for doc_id, piece_tokens in pieces)
    assert actual == expected


def test_sample_packing_is_contiguous_and_near_optimal(spark, sample):
    pieces = (
        queries.packed_pieces(spark, sample)
        .toPandas()
        .sort_values(["sequence_id", "offset"])
    )
    ends = pieces.groupby("sequence_id").length.cumsum()
    assert (ends - pieces.length == pieces.offset).all() and ends.max() <= 1024
    pieces_by_doc = pieces.sort_values(["doc_id", "piece"])
    assert (
        pieces_by_doc.groupby("doc_id").length.cumsum() - pieces_by_doc.length
        == pieces_by_doc.start
    ).all()
    assert set(pieces.length[pieces.piece > 0]) == {1024}
    tokenize = reference_tokenizer()
    texts = dict(
        read_table(spark, sample, "documents").select("doc_id", "text").collect()
    )
    for piece in pieces.itertuples():
        ids = np.array([*tokenize(texts[piece.doc_id]), 2], "<u4")
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start : piece.start + piece.length]
        )
    assert pieces.sequence_id.nunique() <= 1.005 * pieces.length.sum() / 1024


def test_empty_input_returns_no_pieces_and_oversized_piece_raises(frame, texts):
    assert pack_pieces(
        tokenize_into_pieces(texts(), get_tokenizer_path(), 2, 64), 64
    ).isEmpty()
    with pytest.raises(ValueError, match="length from 1 to 64"):
        pack_pieces(frame("doc_id BIGINT, piece INT, length BIGINT", (1, 0, 65)), 64)


def test_tasks_on_same_worker_share_tokenizer():
    shared_state = {"definition": get_tokenizer_path().read_text()}
    tokenize = reference_tokenizer()
    encoder = Encoder.for_task(shared_state)
    for text in ("one two", "two three"):
        assert Encoder.for_task(shared_state) is encoder
        assert encoder.encode(pa.array([text])).to_lists().to_pylist() == [
            tokenize(text)
        ]
