-- DuckDB: each document's log10 probability under a smoothed word unigram model.
-- A space, which no word holds, stands for the end of a text.
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ), '[^ \x09-\x0D]+'), ' ')) AS token
    FROM documents JOIN folds USING (doc_id)
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
       (SELECT n FROM totals) AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.1::DOUBLE) / (SELECT n + 0.1::DOUBLE * (v + 1) FROM totals)))
           AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
