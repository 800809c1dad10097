-- Per amount line, the key's sum and count over the trailing ten minutes up to that line.
WITH p AS (SELECT line_id, string_split(line, ',') AS f FROM amount_lines),
v AS (SELECT line_id, f[1] AS key, try_cast(f[2] AS BIGINT) AS ts, f[3] AS name, try_cast(f[4] AS DOUBLE) AS amount
      FROM p WHERE len(f) = 4 AND regexp_full_match(f[2], '[0-9]+')
        AND regexp_full_match(f[4], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')),
a AS (SELECT * FROM v WHERE ts IS NOT NULL AND amount IS NOT NULL AND isfinite(amount))
SELECT t.line_id, t.key, t.ts, sum(l.amount) AS trailing_sum, count(*) AS trailing_rows
FROM a t JOIN a l ON l.key = t.key AND l.ts > t.ts - 600000 AND l.ts <= t.ts
                  AND (l.ts < t.ts OR l.line_id <= t.line_id)
GROUP BY t.line_id, t.key, t.ts
