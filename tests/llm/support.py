"""Synthetic text data and helpers for the tests."""

import random
import re

SYLLABLES = {
    "aa": ("ka", "ti", "mo", "ru", "ne", "sa"),
    "bb": ("sch", "ein", "ung", "ber", "öl", "ach"),
}


def generate_text(seed, num_words, lang="aa"):
    """Generate `num_words` words in a synthetic language, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5)))
        for _ in range(num_words)
    )


def words(text):
    """Split `text` on ASCII whitespace, treating None as empty."""
    return re.findall(r"[^ \t-\r]+", text or "")


def index_by_id(df):
    """Collect the rows of `df` into a dict keyed by doc_id."""
    return {row.doc_id: row for row in df.collect()}


def assert_extra_columns_preserved(result, *overwritten):
    """Assert that column names are unique and the conflicting extra columns are unchanged unless in `overwritten`."""
    assert len(result.columns) == len(set(result.columns))
    assert {
        value
        for name in set(CONFLICTING_COLUMNS) - set(overwritten)
        for value in result[name]
    } == {"own"}


CONFLICTING_COLUMNS = (
    "row",
    "key",
    "hash",
    "size",
    "kept",
    "score",
    "spans",
    "digest",
    "group",
    "serial",
    "_bits",
    "a.b",
)
EDGE_CASE_ROWS = (
    (1, None, "aa", "web"),
    (2, "", None, "web"),
    (3, " \t\r\n\v\f", "bb", None),
    (4, "\n".join(generate_text(line, 15) for line in range(100, 8100)), "aa", "books"),
    (5, generate_text(5, 80, "bb"), "bb", "web"),
    (5, generate_text(5, 80, "bb"), "bb", "web"),
    (None, generate_text(6, 70), None, None),
    (7, "12 + 34 \x00 🙂", "aa", "web"),
)
