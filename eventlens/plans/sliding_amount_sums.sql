-- Amount totals per key over one-hour windows sliding every fifteen minutes.
WITH p AS (SELECT line_id, string_split(line, ',') AS f FROM amount_lines),
v AS (SELECT line_id, f[1] AS key, try_cast(f[2] AS BIGINT) AS ts, f[3] AS name, try_cast(f[4] AS DOUBLE) AS amount
      FROM p WHERE len(f) = 4 AND regexp_full_match(f[2], '[0-9]+')
        AND regexp_full_match(f[4], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')),
a AS (SELECT * FROM v WHERE ts IS NOT NULL AND amount IS NOT NULL AND isfinite(amount)), x AS (SELECT *, ts // 900000 * 900000 - k * 900000 AS ws FROM a, range(4) t(k))
SELECT key, epoch_ms(ws) AS window_start, epoch_ms(ws + 3600000) AS window_end, sum(amount) AS total,
       count(*) AS rows, max(amount) AS max_amount
FROM x GROUP BY key, ws
