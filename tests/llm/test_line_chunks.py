"""Test content-defined line chunk deduplication against pure-Python reference implementations."""

import random
from itertools import combinations_with_replacement, product

import pytest
import xxhash
from pyspark.sql import functions as F

from shopwright.llm import line_chunks
from shopwright.llm.line_chunks import remove_duplicate_chunks
from tests.llm.support import (
    assert_extra_columns_preserved,
    index_by_id,
    generate_text,
    words,
)
from tests.support.inspect import collect_rows


def reference_chunks(lines):
    hashes = [xxhash.xxh64_intdigest(line.encode(), seed=42) for line in lines]
    unsigned = [
        curr ^ (prev << 1 | prev >> 63) % 2**64
        for prev, curr in zip([0, *hashes], hashes, strict=False)
    ]
    rolling_hashes = [value - 2**64 * (value >> 63) for value in unsigned]
    start = 0
    for line in range(2, len(lines) - 1):
        prev_hash, curr_hash, next_hash = rolling_hashes[line - 2 : line + 1]
        if curr_hash > max(prev_hash, next_hash) or (
            prev_hash == curr_hash == next_hash and line % 2 == 0
        ):
            yield tuple(lines[start:line])
            start = line
    yield tuple(lines[start:])


def reference_chunk_dedup(texts):
    seen = set()
    for text in texts:
        retained_lines = []
        for chunk in reference_chunks(text.split("\n")):
            retained_lines += [] if chunk in seen and len(chunk) > 1 else chunk
            seen.add(chunk)
        yield "\n".join(retained_lines)


def reference_chunk_dedup_with_margins(texts, margin=8):
    first_occurrences = {}
    for text in texts:
        lines, duplicates, start = text.split("\n"), [], 0
        for chunk in reference_chunks(lines):
            if chunk in first_occurrences and len(chunk) > 1:
                duplicates.append(
                    (range(start, start + len(chunk)), *first_occurrences[chunk])
                )
            first_occurrences.setdefault(chunk, (dict(enumerate(lines)), start))
            start += len(chunk)
        duplicate_lines = {line for span, _, _ in duplicates for line in span}
        removed = set(duplicate_lines)
        for span, original_lines, original_start in duplicates:
            for side in (range(span.start - 1, -1, -1), range(span.stop, len(lines))):
                for line in side[:margin]:
                    if line in duplicate_lines or lines[line] != original_lines.get(
                        original_start + line - span.start
                    ):
                        break
                    removed.add(line)
        yield "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )


def reference_passage_dedup(texts, passage_words):
    seen = set()
    for text in texts:
        lines, removed = text.split("\n"), set()
        nonblank_indices = [index for index, line in enumerate(lines) if words(line)]
        for first, last in combinations_with_replacement(nonblank_indices, 2):
            passage = "\n".join(lines[first : last + 1])
            if passage in seen and len(words(passage)) > passage_words:
                removed.update(range(first, last + 1))
            seen.add(passage)
        yield removed


@pytest.mark.parametrize("colliding", [False, True])
def test_chunk_dedup_is_exact_despite_hash_collisions(texts, monkeypatch, colliding):
    if colliding:
        monkeypatch.setattr(line_chunks, "chunk_hash", lambda _: F.lit(0))
    rng = random.Random(1)
    inputs = [
        "\n".join(rng.choices(["a", "a ", "b\r", "", "é"], k=rng.randint(1, 25)))
        for _ in range(80)
    ]
    cleaned = index_by_id(remove_duplicate_chunks(texts(*inputs), margin=0))
    assert (
        [cleaned[doc_id].text for doc_id in range(len(inputs))]
        == list(reference_chunk_dedup(inputs))
        != inputs
    )


def test_removes_margin_lines_matching_first_occurrence(texts):
    rng = random.Random(2)
    inputs = [
        "\n".join(rng.choices(["a", "a ", "b\r", "", "é"], k=rng.randint(1, 40)))
        for _ in range(80)
    ]
    cleaned = index_by_id(remove_duplicate_chunks(texts(*inputs)))
    expected = list(reference_chunk_dedup_with_margins(inputs))
    assert (
        [cleaned[doc_id].text for doc_id in range(len(inputs))]
        == expected
        != list(reference_chunk_dedup(inputs))
    )


def test_hash_collision_does_not_remove_matching_margins(texts, monkeypatch):
    monkeypatch.setattr(line_chunks, "chunk_hash", F.size)
    inputs = [
        "\n".join(f"{doc} {line}" if line % 2 else "rule" for line in range(12))
        for doc in range(20)
    ]
    assert (
        remove_duplicate_chunks(texts(*inputs)).where("n_removed_lines > 0").isEmpty()
    )


def test_removes_duplicate_passage_at_any_offset_and_preserves_surrounding_lines(texts):
    passage = [generate_text(line, 6) for line in range(40)]
    inputs = [
        [*(f"head {offset} {n}" for n in range(offset)), *passage, f"foot {offset}"]
        for offset in range(6)
    ]
    cleaned = index_by_id(remove_duplicate_chunks(texts(*map("\n".join, inputs))))
    assert cleaned[0].n_removed_lines == 0
    for offset in range(1, 6):
        assert cleaned[offset].n_removed_lines == 40
        assert cleaned[offset].removed_spans == [(offset, 40)]
        assert set(cleaned[offset].text.split("\n")) == set(inputs[offset]) - set(
            passage
        )


def test_fully_removes_short_duplicate_passage_at_any_offset(texts):
    even_lengths = [[50 // n_lines + 1] * n_lines for n_lines in range(2, 9)]
    uneven_lengths = [[60, 3], [3, 60], [2, 30, 30, 2, 2], [25, 0, 0, 26], [1] * 51]
    inputs, expected = [], []
    for case, (lengths, offset) in enumerate(
        product(even_lengths + uneven_lengths, range(6))
    ):
        passage = [
            generate_text(f"{case} {line}", length)
            for line, length in enumerate(lengths)
        ]
        original = "\n".join([f"title {case}", *passage, f"end {case}"])
        header = [f"head {case} {n}" for n in range(offset)]
        footer = [f"foot {case} {n}" for n in range(offset % 3)]
        inputs += [original, "\n".join(header + passage + footer)]
        expected += [
            (original, []),
            ("\n".join(header + footer), [(offset, len(passage))]),
        ]
    cleaned = index_by_id(remove_duplicate_chunks(texts(*inputs)))
    assert [
        (cleaned[doc_id].text, cleaned[doc_id].removed_spans)
        for doc_id in range(len(inputs))
    ] == expected


@pytest.mark.parametrize("colliding", [False, True])
def test_removes_only_duplicate_passages_when_no_chunks_match(
    texts, monkeypatch, colliding
):
    chunk_spans = line_chunks.chunk_spans
    monkeypatch.setattr(
        line_chunks, "chunk_spans", lambda *args: F.slice(chunk_spans(*args), 1, 0)
    )
    if colliding:
        monkeypatch.setattr(line_chunks, "chunk_hash", lambda _: F.lit(0))
    rng = random.Random(3)
    lines = [
        "",
        " \r",
        "a",
        "a ",
        "b\tc",
        "é f g",
        generate_text(1, 6),
        generate_text(2, 7),
    ]
    inputs = ["\n".join(rng.choices(lines, k=rng.randint(1, 30))) for _ in range(80)]
    cleaned = index_by_id(remove_duplicate_chunks(texts(*inputs), passage_words=6))
    for doc_id, expected in enumerate(reference_passage_dedup(inputs, 6)):
        assert {
            start + n
            for start, count in cleaned[doc_id].removed_spans
            for n in range(count)
        } == expected


def test_removes_single_duplicate_line_only_above_passage_threshold(texts):
    inputs = [
        f"{name}\n{generate_text(count, count)}\n{name}"
        for count in (50, 51)
        for name in ("first", "second")
    ]
    cleaned = index_by_id(remove_duplicate_chunks(texts(*inputs)))
    assert [cleaned[doc_id].text for doc_id in range(4)] == [
        *inputs[:3],
        "second\nsecond",
    ]
    assert cleaned[3].removed_spans == [(1, 1)]


def test_preserves_edge_case_rows_and_empties_long_duplicate(odd_docs):
    duplicate = odd_docs.where("doc_id = 4").withColumn("doc_id", F.lit(40))
    cleaned = remove_duplicate_chunks(odd_docs.union(duplicate))
    assert collect_rows(cleaned, "doc_id", "text") == collect_rows(
        odd_docs.union(duplicate.withColumn("text", F.lit(""))), "doc_id", "text"
    )
    assert_extra_columns_preserved(cleaned.toPandas())


def test_empty_input_returns_no_rows(texts):
    assert remove_duplicate_chunks(texts()).isEmpty()
