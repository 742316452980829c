"""Test each refinement stage of exact deduplication."""

from shopwright.llm import membership
from shopwright.llm.exact_copies import drop_exact_duplicates, mark_exact_duplicates
from tests.llm.support import assert_extra_columns_preserved
from tests.support.inspect import multiset, collect_rows


def test_distinguishes_by_length_prefix_or_suffix_and_keeps_longest_then_first(texts):
    prefix = "x" * 100
    docs = texts(
        f"{prefix}a", f"{prefix}b", f"{prefix} a", f"{prefix}\ta", f"y{prefix}", "ab"
    )
    assert collect_rows(mark_exact_duplicates(docs)) == multiset(
        (0, 2, 3, False),
        (1, 1, 1, True),
        (2, 2, 3, True),
        (3, 2, 3, False),
        (4, 4, 1, True),
        (5, 5, 1, True),
    )


def test_handles_saturated_bitmap_and_skewed_group(spark, monkeypatch):
    monkeypatch.setattr(membership, "BITMAP_WORDS", 1)
    text_expr = "if(id < 1000, 'hot', string(if(id < 2000, id DIV 2, id))) AS text"
    marked = mark_exact_duplicates(
        spark.range(3000).selectExpr("id AS doc_id", text_expr)
    )
    assert collect_rows(marked.where("kept"), "group_size") == {
        (1000,): 1,
        (2,): 500,
        (1,): 1000,
    }


def test_deduplicates_blank_texts_and_identical_rows(odd_docs):
    marked = mark_exact_duplicates(odd_docs)
    assert collect_rows(marked, "doc_id", "keep_id", "group_size", "kept") == multiset(
        *((1, 3, 3, False), (2, 3, 3, False), (3, 3, 3, True)),
        *((5, 5, 2, True), (5, 5, 2, False)),
        *((4, 4, 1, True), (7, 7, 1, True), (None, None, 1, True)),
    )
    assert_extra_columns_preserved(marked.toPandas(), "kept")
    assert collect_rows(drop_exact_duplicates(odd_docs)) == collect_rows(
        odd_docs.where("doc_id > 2 OR doc_id IS NULL").distinct()
    )


def test_empty_input_returns_no_rows(texts):
    assert mark_exact_duplicates(texts()).isEmpty()
