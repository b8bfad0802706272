WITH split AS (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS text FROM documents
), lines AS MATERIALIZED (
    SELECT row_id, doc_id, md5(text) AS digest, unnest(string_split(text, chr(10))) AS line,
           generate_subscripts(string_split(text, chr(10)), 1) AS position
    FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
), common AS (
    SELECT line_key FROM keyed WHERE line_key <> '' GROUP BY line_key HAVING count(DISTINCT (doc_id, digest)) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(common.line_key) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (common.line_key IS NULL), '')) AS kept_sha256
FROM keyed LEFT JOIN common ON keyed.line_key = common.line_key
GROUP BY row_id, doc_id
