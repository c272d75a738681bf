"""Brute-force DuckDB reference SQL that defines the expected results of the exact corpus queries."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

SUBSTRING_DEDUP = f"""
    WITH split AS (
        SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}) AS words FROM documents
    ), placed AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
    ), windows AS (
        SELECT *, if(count(*) OVER ahead = 50, string_agg(word, ' ') OVER ahead, NULL) AS run
        FROM placed
        WINDOW ahead AS (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
        )
    ), repeats AS (
        SELECT doc_id, word, place,
            run IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY run) AS is_repeat
        FROM windows
    ), kept AS (
        SELECT * FROM repeats
        QUALIFY NOT bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING)
    )
    SELECT doc_id, n_words, n_words - count(word) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place), '')) AS kept_sha256
    FROM (SELECT doc_id, len(words) AS n_words FROM split) LEFT JOIN kept USING (doc_id)
    GROUP BY doc_id, n_words
"""

NEAR_DUPLICATE_CLUSTERS = f"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), {_WORD_PATTERN}
        ) AS words
        FROM documents
    ), shingles AS (
        SELECT DISTINCT doc_id, unnest(
            [array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]
        ) AS shingle
        FROM split WHERE len(words) > 0
    ), sized AS (
        SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
    ), links AS (
        SELECT x.doc_id AS a, y.doc_id AS b
        FROM sized x JOIN sized y USING (shingle)
        GROUP BY a, b, x.size, y.size
        HAVING 100 * count(*) >= 75 * (x.size + y.size - count(*))
    ), reach AS (
        SELECT doc_id, doc_id AS reached FROM documents
        UNION SELECT doc_id, b FROM reach JOIN links ON a = reached
    )
    SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = reach.doc_id) AS n_shingles,
        min(reached) AS component_id
    FROM reach GROUP BY doc_id
"""

QUALITY_RULE_RESULTS = f"""
    WITH split AS (
        SELECT doc_id, whole, regexp_extract_all(whole, {_WORD_PATTERN}) AS words,
            [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] lines
        FROM (SELECT doc_id, coalesce(text, '') AS whole FROM documents)
    ), triples AS (
        SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
            unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, len(words) - 1)]) AS run
        FROM split
    ), repeated AS (
        SELECT doc_id, count(DISTINCT place + step) AS n_covered
        FROM (FROM triples QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1), range(3) t(step)
        GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words,
        coalesce(list_sum([len(word) FOR word IN words]), 0)::BIGINT AS word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_covered, 0) AS n_repeat_words,
        n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
        NOT base_failed AND 10 * n_symbols <= n_words AND 2 * n_dup_lines <= len(lines)
            AND 2 * len(regexp_extract_all(whole, '[A-Z]')) <= word_chars
            AND 2 * len(regexp_extract_all(whole, '[0-9]')) <= word_chars
            AND word_chars BETWEEN 2 * n_words AND 15 * n_words AS kept
    FROM split LEFT JOIN repeated USING (doc_id)
"""
