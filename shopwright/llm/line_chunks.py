"""Deduplicate runs of lines across the corpus using content-defined chunking."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwright.llm.corpus import WORD_PATTERN, pack_row, document_key, let, unpack_row
from shopwright.llm.membership import flag_possible_members
from shopwright.operators.joins import lookup_join
from shopwright.session import materialize


def remove_duplicate_chunks(
    docs: DataFrame, window: int = 2, passage_words: int | None = 50, margin: int = 8
) -> DataFrame:
    """Remove duplicate chunks from each row's `text`, adding the sorted `removed_spans` and `n_removed_lines`.

    Lines are split on line feeds, numbered from 0 and grouped by `chunk_spans`. Among byte-identical chunks, within
    or across documents, the first is kept, ordered by id (nulls last) and then line number. Duplicate passages rarely
    align with chunk boundaries, so each duplicate is extended by up to `margin` lines on either side while it still
    matches the first occurrence. Hashes only select candidate spans; matches are verified byte for byte.

    Regardless of chunk boundaries, a run of whole lines with more than `passage_words` words is removed, from its
    first non-blank line to its last, if an identical run starts earlier. The runs may overlap, so cyclically repeated
    lines keep one cycle. A single line is removed on its own only if it exceeds that word count. Set `passage_words`
    to None to match on chunks only.

    No rows are dropped. A text with all its lines removed becomes empty, and null and empty texts are unchanged. Rows
    with the same id and text count as one document, so they get the same result and are not duplicates of each other.
    """
    texts = docs.select(document_key().alias("key"), "text")
    fingerprint = let(
        F.split("text", "\n"),
        lambda lines: _hash_lines_and_chunks(lines, window, passage_words),
    )
    fingerprints = materialize(
        texts.select("key", F.inline(F.array(fingerprint))).distinct()
    )
    chunks = fingerprints.select("key", F.inline("chunks"))
    duplicate_hashes = (
        chunks.groupBy("hash").count().where(F.col("count") > 1).select("hash")
    )
    matched_chunks = materialize(
        lookup_join(chunks, duplicate_hashes, "hash", "left_semi")
    )
    extended_spans = materialize(
        _extend_duplicate_spans(
            matched_chunks.where("is_chunk"),
            fingerprints.select("key", "hashes"),
            margin,
        )
    )
    candidates = matched_chunks.select("key", "span").unionByName(extended_spans)
    duplicates = candidates.join(
        _find_first_occurrences(texts, candidates), ["key", "span"], "left_anti"
    )

    removals = _collect_spans_by_document(duplicates).select(
        "key", _spans_to_line_numbers(F.col("spans")).alias("removed")
    )
    marked = lookup_join(
        docs.select(pack_row(docs), document_key().alias("key")), removals, "key"
    )
    removed_lines = F.coalesce("removed", F.array().cast("array<int>"))
    deduplicated_text = let(
        F.split("row.text", "\n"), lambda lines: _remove_lines(lines, removed_lines)
    )
    return unpack_row(
        marked,
        text=F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(
            deduplicated_text
        ),
        removed_spans=_line_numbers_to_spans(removed_lines),
        n_removed_lines=F.size(removed_lines),
    )


def chunk_spans(line_hashes: Column, window: int) -> Column:
    """Return the (`first_line`, `n_lines`) span of each chunk in a text, given one hash per line.

    Chunks end at local maxima of a cyclic-polynomial rolling hash over the last `window` line hashes. A boundary
    depends only on nearby lines, so an insertion does not move distant boundaries. Chunks average three lines and have
    at least two, unless the text is a single line. A run of identical lines has no peak and is split into pairs.
    """
    n_lines = F.size(line_hashes)

    def compute_rolling_hash(line_hash: Column, line: Column) -> Column:
        previous_hashes = (
            _rotate_left(F.zeroifnull(F.get(line_hashes, line - lag)), lag)
            for lag in range(1, window)
        )
        return reduce(lambda acc, x: acc.bitwiseXOR(x), previous_hashes, line_hash)

    def find_boundaries(rolling_hashes: Column) -> Column:
        def is_boundary(line: Column) -> Column:
            before, current, after = (
                F.get(rolling_hashes, line + offset) for offset in (-2, -1, 0)
            )
            is_peak = (current > before) & (current > after)
            is_plateau_split = (
                (current == before) & (current == after) & (line % 2 == 0)
            )
            return (
                (line == 0)
                | (line == n_lines)
                | (line.between(2, n_lines - 2) & (is_peak | is_plateau_split))
            )

        return F.filter(F.sequence(F.lit(0), n_lines), is_boundary)

    def boundaries_to_spans(boundaries: Column) -> Column:
        return F.transform(
            F.slice(boundaries, 2, n_lines),
            lambda end, index: _make_span(boundaries[index], end - boundaries[index]),
        )

    return let(
        let(F.transform(line_hashes, compute_rolling_hash), find_boundaries),
        boundaries_to_spans,
    )


def chunk_hash(line_hashes: Column) -> Column:
    """Hash a chunk to find candidate duplicates. Identical chunks must hash equally; collisions are allowed."""
    return F.xxhash64(line_hashes)


def _hash_lines_and_chunks(
    lines: Column, window: int, passage_words: int | None
) -> Column:
    """Fingerprint a text as its line `hashes` and the (`span`, `hash`, `is_chunk`) of each of its `chunks`.

    `chunks` also includes the shortest passages, with `is_chunk` set to false. These overlap and need no margins.
    """

    def build_fingerprint(hashes: Column) -> Column:
        def build_entry(span: Column, is_chunk: bool) -> Column:
            span_hash = chunk_hash(_slice_by_span(hashes, span))
            return F.struct(
                span.alias("span"),
                span_hash.alias("hash"),
                F.lit(is_chunk).alias("is_chunk"),
            )

        def build_entries(spans: Column) -> Column:
            chunks = F.transform(spans, lambda span: build_entry(span, True))
            if passage_words is None:
                return chunks
            passages = _spans_except(
                _find_shortest_passages(lines, passage_words), spans
            )
            return F.concat(
                chunks, F.transform(passages, lambda span: build_entry(span, False))
            )

        chunks = let(
            F.filter(chunk_spans(hashes, window), lambda span: span.n_lines > 1),
            build_entries,
        )
        return F.struct(hashes.alias("hashes"), chunks.alias("chunks"))

    return let(F.transform(lines, lambda line: F.xxhash64(line)), build_fingerprint)


def _find_shortest_passages(lines: Column, passage_words: int) -> Column:
    """For each non-blank line, find the shortest spans of over `passage_words` words that start there and end there.

    These spans depend only on their own lines, and those inside a longer passage cover it: a line that ends no such
    span falls within the passage's first span. Spans never start or end on a blank line, which bounds how many cover
    any line. Blank lines next to a single-line passage are covered by an extra span to the nearest non-blank line.
    """
    min_words = passage_words + 1
    long_line_pattern = rf"^\s*+(?:\S++\s++){{{passage_words}}}\S"

    def count_words(line: Column, line_number: Column) -> Column:
        n_words = F.when(line.rlike(long_line_pattern), min_words).otherwise(
            F.regexp_count(line, F.lit(WORD_PATTERN))
        )
        return F.struct(line_number.alias("line"), n_words.alias("words"))

    def accumulate_words(acc: Column, next_line: Column) -> Column:
        extended = F.struct(
            next_line.line.alias("line"), (acc.words + next_line.words).alias("words")
        )
        return F.when(acc.words >= min_words, acc).otherwise(extended)

    def find_shortest_span(start: Column, neighbours: Column) -> Column:
        def to_span(end: Column) -> Column:
            return F.when(
                end.words >= min_words,
                _make_span(
                    F.least(start.line, end.line), F.abs(end.line - start.line) + 1
                ),
            )

        return F.aggregate(neighbours, start, accumulate_words, to_span)

    def span_blank_lines(start: Column, end: Column) -> Column:
        n_lines = end.line - start.line + 1
        return F.when(
            (n_lines > 2) & (start.words + end.words >= min_words),
            _make_span(start.line, n_lines),
        )

    def build_spans(non_blank_lines: Column) -> Column:
        def build_spans_for_line(start: Column, index: Column) -> Column:
            lookback = F.least(index, F.lit(passage_words))
            before = F.slice(non_blank_lines, index - lookback + 1, lookback)
            after = F.slice(non_blank_lines, index + 2, passage_words)
            gap_span = span_blank_lines(start, F.get(non_blank_lines, index + 1))
            return F.array(
                find_shortest_span(start, after),
                find_shortest_span(start, F.reverse(before)),
                gap_span,
            )

        return F.array_compact(
            F.flatten(F.transform(non_blank_lines, build_spans_for_line))
        )

    return let(
        F.filter(F.transform(lines, count_words), lambda line: line.words > 0),
        build_spans,
    )


def _spans_except(spans: Column, excluded: Column) -> Column:
    """Return the distinct `spans` not in `excluded`. Uses longs, as Spark hashes them but compares structs pairwise."""

    def pack_span(span: Column) -> Column:
        return F.shiftleft(span.first_line.cast("long"), 32) + span.n_lines

    def unpack_span(packed: Column) -> Column:
        return _make_span(
            F.shiftright(packed, 32).cast("int"), (packed % 2**32).cast("int")
        )

    return F.transform(
        F.array_except(F.transform(spans, pack_span), F.transform(excluded, pack_span)),
        unpack_span,
    )


def _extend_duplicate_spans(
    matched_chunks: DataFrame, line_hashes: DataFrame, margin: int
) -> DataFrame:
    """Return the (`key`, `span`) of each duplicate and its first occurrence, extended over matching adjacent lines.

    Each chunk is paired only with its first occurrence, so the work is linear in the number of duplicates.
    """
    first_occurrences = (
        matched_chunks.groupBy("hash")
        .agg(F.min(F.struct("key", "span")).alias("first"))
        .select("first.*", "hash")
    )
    duplicates = matched_chunks.join(first_occurrences, ["key", "span"], "left_anti")
    duplicate_contexts = _with_context_hashes(
        duplicates, line_hashes, margin, overlap=False
    ).where("size(before) + size(after) > 0")
    first_contexts = _with_context_hashes(
        first_occurrences, line_hashes, margin, overlap=True
    ).select("hash", F.struct("*").alias("first"))
    pairs = lookup_join(
        duplicate_contexts.select("hash", F.struct("*").alias("later")),
        first_contexts,
        "hash",
        "inner",
    )

    def count_matching_lines(side: str) -> Column:
        matches = F.zip_with(
            f"first.{side}", f"later.{side}", lambda left, right: left.eqNullSafe(right)
        )
        return F.array_position(F.array_append(matches, False), False).cast("int") - 1

    def extend_span(chunk: Column) -> Column:
        span = _make_span(
            chunk.span.first_line - F.col("back"),
            chunk.span.n_lines + F.col("back") + F.col("ahead"),
        )
        return F.struct(chunk.key.alias("key"), span.alias("span"))

    extendable_pairs = pairs.withColumns(
        {"back": count_matching_lines("before"), "ahead": count_matching_lines("after")}
    ).where("back + ahead > 0")
    return extendable_pairs.select(
        F.inline(F.array(extend_span(F.col("first")), extend_span(F.col("later"))))
    ).distinct()


def _with_context_hashes(
    chunks: DataFrame, line_hashes: DataFrame, margin: int, overlap: bool
) -> DataFrame:
    """Add the hashes of the lines `before` and `after` each chunk, nearest first.

    If `overlap` is false, the context stops at neighbouring `chunks`, so chunks in the middle of a passage have none.
    """

    def add_context(chunk: Column, index: Column) -> Column:
        start = chunk.span.first_line
        end = _span_end(chunk.span)
        low = F.greatest(start - margin, F.lit(0))
        high = end + margin
        if not overlap:
            low = F.greatest(low, _span_end(F.get("chunks", index - 1).span))
            high = F.least(high, F.get("chunks", index + 1).span.first_line)
        before = F.slice("hashes", low + 1, start - low)
        after = F.slice("hashes", end + 1, high - end)
        return chunk.withField("before", F.reverse(before)).withField("after", after)

    chunks_by_doc = chunks.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("span", "hash"))).alias("chunks")
    )
    return chunks_by_doc.join(line_hashes, "key").select(
        "key", F.inline(F.transform("chunks", add_context))
    )


def _find_first_occurrences(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the (`key`, `span`) of the first candidate per distinct content. Duplicates are combined map-side first."""
    key_hash = F.xxhash64("key").alias("probe")
    prefiltered = flag_possible_members(
        texts.select("*", key_hash), candidates.select(key_hash), "probe", "likely"
    ).where("likely")
    candidate_docs = lookup_join(
        prefiltered.select("key", "text"),
        _collect_spans_by_document(candidates),
        "key",
        "inner",
    )

    def extract_contents(lines: Column) -> Column:
        return F.transform(
            "spans",
            lambda span: F.struct(
                span.alias("span"),
                F.array_join(_slice_by_span(lines, span), "\n").alias("content"),
            ),
        )

    chunks = candidate_docs.select(
        "key", F.inline(let(F.split("text", "\n"), extract_contents))
    )
    return (
        chunks.groupBy("content")
        .agg(F.min(F.struct("key", "span")).alias("first"))
        .select("first.*")
    )


def _collect_spans_by_document(chunks: DataFrame) -> DataFrame:
    return chunks.groupBy("key").agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )


def _spans_to_line_numbers(spans: Column) -> Column:
    """Return the sorted, distinct line numbers covered by `spans`."""
    line_numbers = F.flatten(
        F.transform(
            spans, lambda span: F.sequence(span.first_line, _span_end(span) - 1)
        )
    )
    return F.sort_array(F.array_distinct(line_numbers))


def _line_numbers_to_spans(line_numbers: Column) -> Column:
    """Merge sorted `line_numbers` into the fewest contiguous spans that cover exactly those lines."""

    def find_run_edges(direction: int) -> Column:
        return F.filter(
            line_numbers,
            lambda line, index: ~F.get(line_numbers, index + direction).eqNullSafe(
                line + direction
            ),
        )

    return F.zip_with(
        find_run_edges(-1),
        find_run_edges(1),
        lambda first, last: _make_span(first, last - first + 1),
    )


def _remove_lines(lines: Column, removed_lines: Column) -> Column:
    remaining_lines = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), removed_lines
    )
    return F.array_join(F.transform(remaining_lines, lambda line: lines[line]), "\n")


def _make_span(first_line: Column, n_lines: Column) -> Column:
    return F.struct(first_line.alias("first_line"), n_lines.alias("n_lines"))


def _span_end(span: Column) -> Column:
    return span.first_line + span.n_lines


def _slice_by_span(line_values: Column, span: Column) -> Column:
    return F.slice(line_values, span.first_line + 1, span.n_lines)


def _rotate_left(value: Column, bits: int) -> Column:
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits))
