WITH split AS MATERIALIZED (
    SELECT
        row_number() OVER () AS row_no,
        doc_id,
        coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(whole, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
),
phrases AS (
    SELECT
        *,
        word = lag(word) OVER reading AS stutters,
        word || ' ' || lead(word, 1) OVER reading || ' ' || lead(word, 2) OVER reading
            || ' ' || lead(word, 3) OVER reading || ' ' || lead(word, 4) OVER reading AS phrase
    FROM placed
    WINDOW reading AS (PARTITION BY row_no ORDER BY place)
),
repeated AS (
    SELECT row_no, count(DISTINCT place + ahead) AS n_repeat_words
    FROM (
        SELECT row_no, place FROM phrases
        WHERE phrase IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY row_no, phrase) > 1
    ), range(5) AS steps (ahead)
    GROUP BY row_no
),
measured AS (
    SELECT
        doc_id,
        len(words) AS n_words,
        length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
        len(regexp_extract_all(whole, '\p{Lu}{2,}')) AS n_capital_runs,
        len(regexp_extract_all(whole, '[\x00-\x08\x{FFFD}]')) AS n_broken_chars,
        len([word FOR word IN words IF NOT regexp_matches(word, '\p{L}')]) AS n_letterless_words,
        (SELECT count(*) FROM phrases WHERE row_no = split.row_no AND stutters) AS n_stutter_words,
        coalesce(n_repeat_words, 0) AS n_repeat_words,
        len(lines) AS n_lines,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(list_sum([length(line) FOR line IN lines]), 0) AS line_chars,
        coalesce(list_sum([length(line) FOR line IN list_distinct(lines)]), 0) AS distinct_chars,
        len([line FOR line IN lines IF regexp_matches(line, '^\s*[-*•‣◦]\s')]) AS n_bullets,
        len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)\s*$')]) AS n_ellipses
    FROM split LEFT JOIN repeated USING (row_no)
),
judged AS (
    SELECT
        *,
        (n_words < 10)::BIGINT
        + 2 * (n_repeat_words > 0.2 * n_words)::INT
        + 4 * (n_symbols > 0.1 * n_words)::INT
        + 8 * (distinct_chars < 0.8 * line_chars::BIGINT)::INT
        + 16 * (n_stutter_words > 0.25 * n_words)::INT
        + 32 * (n_capital_runs > 0.5 * n_words)::INT
        + 64 * (n_letterless_words > 0.6 * n_words)::INT
        + 128 * (word_chars < 2 * n_words OR word_chars > 20 * n_words)::INT
        + 256 * (n_broken_chars > 0.02 * word_chars)::INT
        + 512 * (n_lines > 2 AND n_bullets > 0.9 * n_lines)::INT
        + 1024 * (n_lines > 2 AND n_ellipses > 0.3 * n_lines)::INT
        + 2048 * (n_words < 50)::INT
        + 4096 * (n_dup_lines > 0.3 * n_lines)::INT AS failed_rules
    FROM measured
)
SELECT
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    failed_rules % 4 > 0 AS base_failed,
    failed_rules % 2048 = 0 AS kept,
    failed_rules,
    2 AS policy_version
FROM judged
