"""Rejects texts whose statistics are outliers for their language and source."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwright.llm.corpus import (
    WORD_PATTERN,
    pack_row,
    let,
    unpack_row,
    text_or_empty,
    extract_words,
)
from shopwright.llm.robust import (
    chi_square_quantile,
    fit_mcd,
    squared_mahalanobis_distance,
)
from shopwright.operators.joins import lookup_join
from shopwright.session import checkpoint, materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)

# Transforms that make the statistics approximately normal, each mapped to a baseline spread tolerated in any group.
FEATURES = {
    "ln(n_words)": 0.5,
    "ln(word_chars / n_words)": 0.05,
    "asin(sqrt(n_symbols / word_chars))": 0.04,
    "asin(sqrt(n_dup_lines / n_lines))": 0.18,
    "asin(sqrt(n_repeat_words / n_words))": 0.12,
}


def evaluate_quality(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    coverage: float = 1 - 1e-6,
    min_peers: int = 50,
) -> DataFrame:
    """Drop the text and add the `compute_text_statistics` counts, `base_failed`, Mahalanobis `distance` and `kept`.

    A text fails the base rules if it has fewer than `min_words` words (including null and empty texts), or if more
    than `max_repeat_percent` of its words are repeated. Failed texts have a null distance and are excluded from the
    fit. The rest are scored against the MCD estimate for their `lang` and `source`, and kept if their distance is
    within the `coverage` quantile expected under a normal distribution. A source with fewer than `min_peers` texts
    falls back to its language, and then to the whole corpus; if that is also too small, only the base rules apply.

    Null is treated as its own language or source. Duplicate rows are counted separately and get the same result.
    """
    base_failed = (F.col("n_words") < max(min_words, 1)) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    text_stats = checkpoint(
        docs.select(
            pack_row(docs, "text"),
            F.inline(F.array(compute_text_statistics(text_or_empty()))),
        )
    )
    features = text_stats.withColumn(
        "vector", F.when(~base_failed, F.array(*map(F.expr, FEATURES)))
    )

    hierarchy = _peer_group_hierarchy(F.col("row.lang"), F.col("row.source"))
    points = features.where(~base_failed).select(
        F.explode(hierarchy).alias("group"), "vector"
    )
    peer_groups = materialize(_select_peer_groups(points, min_peers))
    model = fit_mcd(
        lookup_join(
            points, peer_groups.select("group").distinct(), "group", "left_semi"
        ),
        list(FEATURES.values()),
    )

    scored = lookup_join(
        features.withColumn("own", hierarchy[0]),
        materialize(peer_groups.join(model, "group")),
        "own",
    )
    scored = scored.withColumn(
        "distance", F.sqrt(squared_mahalanobis_distance(len(FEATURES)))
    )
    return unpack_row(
        scored,
        **{name: F.col(name) for name in STATISTICS},
        base_failed=base_failed,
        distance=F.col("distance"),
        kept=~base_failed
        & (
            F.zeroifnull("distance")
            <= chi_square_quantile(coverage, len(FEATURES)) ** 0.5
        ),
    )


def compute_text_statistics(text: Column) -> Column:
    """Return a struct of counts over the full text, computed per row without a shuffle.

    The fields count words (`n_words`), code points in words (`word_chars`), symbols (`n_symbols`), lines containing a
    word (`n_lines`), duplicates among those lines (`n_dup_lines`), and words in repeated trigrams (`n_repeat_words`).
    """

    def build_stats(words: Column, lines: Column) -> Column:
        values = (
            F.size(words),
            F.length(F.concat_ws("", words)),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            F.size(lines) - F.size(F.array_distinct(lines)),
            F.when(F.size(words) > 3, _count_repeated_words(words)).otherwise(0),
            F.size(lines),
        )
        return F.struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(STATISTICS, values, strict=True)
            )
        )

    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        extract_words(text),
        lambda words: let(lines_with_words, lambda lines: build_stats(words, lines)),
    )


def window_hash(*words: Column) -> Column:
    """Hash a word window to 32 bits to find candidate matches. Equal windows must hash equally; collisions are allowed."""
    return F.hash(*words)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting to make duplicates adjacent in O(n log n) for any text.

    Trigrams are first sorted as integer keys that pack a hash and a start index. Only those that share a hash are
    compared as strings.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def encode_key(start: Column) -> Column:
        return F.shiftleft(window_hash(*get_trigram(start)).cast("long"), 32).bitwiseOR(
            start
        )

    def decode_key(key: Column) -> Column:
        start = key.bitwiseAND((1 << 32) - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(start)).alias("content"), start.alias("start")
        )

    keys = F.transform(F.sequence(F.lit(0), F.size(words) - 3), encode_key)
    candidates = _filter_adjacent_matches(
        keys, lambda a, b: F.shiftright(a.bitwiseXOR(b), 32) == 0
    )
    duplicates = _filter_adjacent_matches(
        F.transform(candidates, decode_key), lambda a, b: a.content == b.content
    )
    return F.size(
        F.array_distinct(
            F.flatten(
                F.transform(
                    duplicates, lambda dup: F.sequence(dup.start, dup.start + 2)
                )
            )
        )
    )


def _filter_adjacent_matches(
    items: Column, is_match: Callable[[Column, Column], Column]
) -> Column:
    """Sort `items` and keep those that match an adjacent element according to `is_match`."""

    def filter_sorted(sorted_items: Column) -> Column:
        def has_adjacent_match(item: Column, index: Column) -> Column:
            return is_match(item, F.get(sorted_items, index - 1)) | is_match(
                item, F.get(sorted_items, index + 1)
            )

        return F.filter(sorted_items, has_adjacent_match)

    return let(F.sort_array(items), filter_sorted)


def _peer_group_hierarchy(lang: Column, source: Column) -> Column:
    """Return a document's peer groups from narrowest to widest: language and source, language, and whole corpus."""
    lang = lang.cast("string")
    source = source.cast("string")
    wildcard = F.lit(None).cast("string")
    keys = enumerate([(lang, source), (lang, wildcard), (wildcard, wildcard)])
    groups = (
        F.struct(F.lit(level).alias("width"), a.alias("lang"), b.alias("source"))
        for level, (a, b) in keys
    )
    return F.array(*groups)


def _select_peer_groups(points: DataFrame, min_peers: int) -> DataFrame:
    """Map each language and source (`own`) to its narrowest enclosing `group` with at least `min_peers` points."""
    group_sizes = points.groupBy("group").count()
    candidates = group_sizes.where("group.width = 0").select(
        F.col("group").alias("own")
    )
    candidates = candidates.withColumn(
        "group",
        F.explode(_peer_group_hierarchy(F.col("own.lang"), F.col("own.source"))),
    )
    eligible = lookup_join(
        candidates, group_sizes.where(F.col("count") >= min_peers), "group", "left_semi"
    )
    return eligible.groupBy("own").agg(F.min("group").alias("group"))
