"""Reference implementations of selected corpus queries in plain DuckDB SQL."""

QUALITY_VERDICTS = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_no, source, text,
        regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
        row_number() OVER (ORDER BY len(words), md5(text)) AS standing
    FROM (SELECT DISTINCT source, coalesce(text, '') AS text FROM documents)
), lines AS (
    SELECT *, regexp_replace(lower(array_to_string(line_words, ' ')), '[0-9]', '0', 'g') AS plain
    FROM (
        SELECT *, regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS line_words
        FROM (SELECT text_no, source, standing, unnest(split(text, chr(10))) AS line FROM texts)
    )
    WHERE len(line_words) > 0
), counted AS (
    SELECT *, count(DISTINCT text_no) OVER (PARTITION BY source, plain) > 5 AS frequent FROM lines
), weighed AS (
    SELECT *, 100 * sum(if(frequent, len(line_words), 0)) OVER whole_text
        > 50 * sum(len(line_words)) OVER whole_text
        OR sum(if(frequent, 0, len(line_words))) OVER whole_text < 50 AS depleted
    FROM counted
    WINDOW whole_text AS (PARTITION BY text_no)
), line_counts AS (
    SELECT text_no, count(*) - count(DISTINCT line) AS dup_lines,
        count(*) FILTER (removed) AS removed_lines,
        sum(len(line_words)) FILTER (removed) AS removed_words
    FROM (
        SELECT *, frequent AND NOT (
            bool_and(depleted) OVER holders AND standing = max(standing) OVER holders
        ) AS removed
        FROM weighed
        WINDOW holders AS (PARTITION BY source, plain)
    )
    GROUP BY text_no
), windows AS (
    SELECT text_no, place,
        word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS three
    FROM (SELECT text_no, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
    WINDOW onward AS (PARTITION BY text_no ORDER BY place)
), repeats AS (
    SELECT text_no, count(DISTINCT covered) AS repeat_words
    FROM (
        SELECT text_no, unnest([place, place + 1, place + 2]) AS covered
        FROM (
            FROM windows WHERE three IS NOT NULL
            QUALIFY count(*) OVER (PARTITION BY text_no, three) > 1
        )
    )
    GROUP BY text_no
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(texts.text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(texts.text, '[#*$%&|<>]')) AS n_symbols,
    coalesce(dup_lines, 0) AS n_dup_lines,
    coalesce(repeat_words, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND 100 * coalesce(removed_words, 0) <= 50 * n_words
        AND n_words - coalesce(removed_words, 0) >= 50 AS kept,
    coalesce(removed_lines, 0) AS n_removed_lines,
    coalesce(removed_words, 0)::BIGINT AS n_removed_words
FROM documents
JOIN texts ON texts.text = coalesce(documents.text, '')
    AND texts.source IS NOT DISTINCT FROM documents.source
LEFT JOIN line_counts USING (text_no)
LEFT JOIN repeats USING (text_no)
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, vec_id,
        [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT asked.row_no, asked.vec_id AS query_id, other.vec_id,
        coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(asked.vector, other.vector)]), 0) AS score
    FROM vectors AS asked JOIN vectors AS other ON asked.vec_id <> other.vec_id
    WHERE asked.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER best_first)::INTEGER AS rank, vec_id, score::BIGINT AS score
FROM scores
WINDOW best_first AS (PARTITION BY row_no ORDER BY score DESC, vec_id)
QUALIFY rank <= 5
"""

BENCHMARK_MATCHES = r"""
WITH tokens AS MATERIALIZED (
    SELECT is_item, row_no, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM (
        SELECT false AS is_item, row_number() OVER () AS row_no, doc_id AS id, text FROM documents
        UNION ALL SELECT true, row_number() OVER (), item_id, text FROM benchmark
    )
), corpus AS (
    SELECT count(DISTINCT row_no) AS texts, count(*) AS terms FROM tokens WHERE NOT is_item
), postings AS (
    SELECT row_no, id AS doc_id, term, count(*) AS tf,
        count(*) OVER (PARTITION BY term) AS df,
        (sum(count(*)) OVER (PARTITION BY row_no))::BIGINT AS n
    FROM tokens WHERE NOT is_item GROUP BY row_no, id, term
), scores AS (
    SELECT asked.row_no, asked.id AS item_id, doc_id, sum(
        floor(1000 * ln((2 * texts + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 20 * (50 + 50 * n * texts // terms)))
    )::BIGINT AS score
    FROM (SELECT DISTINCT * FROM tokens WHERE is_item) AS asked JOIN postings USING (term), corpus
    GROUP BY asked.row_no, asked.id, postings.row_no, doc_id
)
SELECT item_id, (row_number() OVER best_first)::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0
WINDOW best_first AS (PARTITION BY row_no ORDER BY score DESC, doc_id NULLS LAST)
QUALIFY rank <= 50
"""
