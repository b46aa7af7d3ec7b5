WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY doc_id NULLS LAST) AS row_no, doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT row_no, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM texts
), shingles AS MATERIALIZED (
    SELECT DISTINCT row_no,
        concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text,
            lead(word, 3) OVER text, lead(word, 4) OVER text) AS shingle
    FROM placed
    WINDOW text AS (PARTITION BY row_no ORDER BY place)
    QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT row_no, count(*) AS n FROM shingles GROUP BY row_no
), shared AS (
    SELECT one.row_no AS a, other.row_no AS b, count(*) AS n
    FROM shingles AS one JOIN shingles AS other USING (shingle)
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b
    FROM shared JOIN sizes AS one ON one.row_no = a JOIN sizes AS other ON other.row_no = b
    WHERE 100 * shared.n >= 80 * (one.n + other.n - shared.n)
), reached(row_no, other) AS (
    SELECT row_no, row_no FROM texts
    UNION
    SELECT row_no, b FROM reached JOIN links ON a = other
), groups AS (
    SELECT row_no, min(other) AS first_row, count(*) AS group_size FROM reached GROUP BY row_no
)
SELECT own.doc_id, coalesce(n, 0) AS n_shingles, leader.doc_id AS component_id, group_size,
    own.row_no = first_row AS kept
FROM texts AS own
JOIN groups USING (row_no)
LEFT JOIN sizes USING (row_no)
JOIN texts AS leader ON leader.row_no = first_row
