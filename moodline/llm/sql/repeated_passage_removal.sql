-- DuckDB: the words that each document loses to windows of 35 words that start in two places.
WITH words AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^ \x09-\x0D]+') AS w FROM documents
), windows AS (
    SELECT doc_id, i, md5(array_to_string(w[i:i + 34], ' ')) AS wording
    FROM words, unnest(range(1, len(w) - 33)) AS starts(i)
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(i, i + 35)) AS i
    FROM windows
    WHERE wording IN (SELECT wording FROM windows GROUP BY wording HAVING count(*) > 1)
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY i) AS kept_words
    FROM (SELECT doc_id, unnest(w) AS word, unnest(range(1, len(w) + 1)) AS i FROM words)
    ANTI JOIN removed USING (doc_id, i)
    GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, len(w) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_words, '')) AS kept_sha256
FROM words LEFT JOIN kept USING (doc_id)
