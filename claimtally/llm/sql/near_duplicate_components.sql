WITH RECURSIVE worded AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT row_id, unnest([array_to_string(words[i + 1:i + 5], ' ')
                                    FOR i IN range(greatest(len(words) - 4, least(len(words), 1)))]) AS shingle
    FROM worded
), sizes AS MATERIALIZED (
    SELECT row_id, doc_id, count(shingle) AS n_shingles FROM worded LEFT JOIN shingles USING (row_id) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other
    FROM (SELECT a.row_id AS one, b.row_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.row_id = one JOIN sizes b ON b.row_id = other
    WHERE 100 * shared >= 75 * (a.n_shingles + b.n_shingles - shared)
), reachable AS (
    SELECT row_id, doc_id AS reached FROM sizes
    UNION SELECT other, reached FROM reachable JOIN links ON one = row_id
)
SELECT doc_id, n_shingles, min(reached) AS component_id
FROM sizes JOIN reachable USING (row_id)
GROUP BY row_id, doc_id, n_shingles
