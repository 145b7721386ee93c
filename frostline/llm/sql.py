"""DuckDB reference SQL for the text query results that SQL can express.

Written for clarity, not scale.
"""

_LOWERED = "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD = r"'[^\x20\x09-\x0D]+'"

UNIGRAM_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 5 = 1 AS held_out,
        unnest(list_append(regexp_extract_all(coalesce({_LOWERED}, ''), {_WORD}), ' end')) AS token
    FROM documents
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), sizes AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.5) / (n + 0.5 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), sizes
GROUP BY doc_id, held_out, n
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[start:start + 3], ' ') AS shingle
    FROM (
        SELECT *, unnest(generate_series(1, greatest(len(words) - 3, 1))) AS start
        FROM (SELECT doc_id, regexp_extract_all({_LOWERED}, {_WORD}) AS words FROM documents)
        WHERE len(words) > 0
    )
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
        GROUP BY ALL
    )
    JOIN sizes a ON a.doc_id = one
    JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n_shingles + b.n_shingles - common)
), reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id,
    (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
"""

QUALITY_COUNTS = f"""
WITH split AS (
    SELECT doc_id, body, regexp_extract_all(body, {_WORD}) AS words,
        list_filter(string_split(body, chr(10)), lambda l: regexp_matches(l, {_WORD})) AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
), repeated AS (
    SELECT doc_id, start
    FROM (SELECT doc_id, words, unnest(generate_series(1, len(words) - 2)) AS start FROM split)
    QUALIFY count(*) OVER (PARTITION BY doc_id, words[start:start + 2]) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS places
    FROM (SELECT doc_id, start + unnest([0, 1, 2]) AS place FROM repeated)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(places, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""
