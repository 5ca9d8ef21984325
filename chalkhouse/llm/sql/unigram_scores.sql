-- DuckDB has no CRC-32, so that of each id is worked out bit by bit.
WITH RECURSIVE checksums(doc_id, step, crc) AS (
    SELECT doc_id, 0, 4294967295 FROM documents
    UNION ALL
    SELECT doc_id, step + 1,
        xor(crc >> 1, 3988292384 * (xor(crc, ascii((doc_id::TEXT)[step // 8 + 1]) >> (step % 8)) & 1))
    FROM checksums
    WHERE step < 8 * length(doc_id::TEXT)
),
tokens AS MATERIALIZED (
    SELECT doc_id, xor(crc, 4294967295) % 5 = 1 AS held_out,
        unnest(regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') || [' end']) AS token
    FROM documents
    JOIN checksums USING (doc_id)
    WHERE step = 8 * length(doc_id::TEXT)
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, (SELECT sum(c)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.5) / (SELECT sum(c) + 0.5 * (count(*) + 1) FROM counts))) AS base_score
FROM tokens
LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
