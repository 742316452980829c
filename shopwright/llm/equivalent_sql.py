"""DuckDB reference SQL for the text queries, as far as SQL can express them. Tests check the Spark code against it."""

_WORD = r"'[^\x20\x09-\x0D]+'"
_WORDS = f"regexp_extract_all(coalesce(text, ''), {_WORD})"
_LOWER_WORDS = f"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), {_WORD})"""

EXACT_DUPLICATE_GROUPS = r"""
SELECT doc_id, first(doc_id) OVER (PARTITION BY text_sha256 ORDER BY code_points DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY text_sha256) AS group_size, doc_id = keep_id AS kept, text_sha256
FROM (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
        sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents)"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct([array_to_string(w[i:i + 4], ' ') FOR i IN generate_series(1, starts)]) AS shingles
    FROM (SELECT doc_id, {_LOWER_WORDS} AS w, greatest(len(w) - 4, sign(len(w))) AS starts FROM documents)),
posted AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM posted a JOIN posted b USING (shingle)
    GROUP BY one, other, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sets UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
SELECT doc_id, len(shingles) AS n_shingles, min(reached) AS component_id, doc_id = component_id AS kept
FROM sets JOIN reach USING (doc_id) GROUP BY 1, 2"""

TEXT_STATISTICS = f"""
WITH parsed AS (
    SELECT doc_id, coalesce(text, '') AS content, {_WORDS} AS w,
        [line FOR line IN string_split(content, chr(10)) IF regexp_matches(line, {_WORD})] AS lines
    FROM documents),
windows AS (
    SELECT doc_id, unnest(generate_series(1, len(w) - 2)) AS start,
        unnest(w[:-3]) AS a, unnest(w[2:-2]) AS b, unnest(w[3:]) AS c
    FROM parsed WHERE len(w) > 2),
repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS repeated
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, a, b, c) > 1), range(3) steps(step) GROUP BY 1)
SELECT doc_id, len(w) AS n_words, coalesce(length(array_to_string(w, '')), 0) AS word_chars,
    len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM parsed LEFT JOIN repeats USING (doc_id)"""

# A space is the end-of-text token, since no word can contain one. The caller must register the crc32 function.
UNIGRAM_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, crc32(doc_id::TEXT) % 5 = 1 AS held_out, unnest({_LOWER_WORDS} || [' ']) AS token FROM documents),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY 1),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.5) / (n + 0.5 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL"""

# Water-filling: capping the first sources in cap/weight order and splitting the rest never overestimates the level.
SOURCE_TARGETS = f"""
WITH sized AS (SELECT doc_id, source, len({_WORDS}) AS size FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY 1),
levels AS (
    SELECT (sum(source_size) OVER () - 3 * (sum(source_size) OVER w - source_size))
        / (sum(weight) OVER () - sum(weight) OVER w + weight) AS level
    FROM sources WINDOW w AS (ORDER BY source_size / weight ROWS UNBOUNDED PRECEDING))
SELECT doc_id, size, source_size, least(weight * (SELECT max(level) FROM levels), 3 * source_size) AS target
FROM sized d JOIN sources s ON d.source IS NOT DISTINCT FROM s.source"""
