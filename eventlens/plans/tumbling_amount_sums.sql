-- Amount totals per key in one-hour tumbling windows, with a cent-truncated mean.
WITH p AS (SELECT line_id, string_split(line, ',') AS f FROM amount_lines),
v AS (SELECT line_id, f[1] AS key, try_cast(f[2] AS BIGINT) AS ts, f[3] AS name, try_cast(f[4] AS DOUBLE) AS amount
      FROM p WHERE len(f) = 4 AND regexp_full_match(f[2], '[0-9]+')
        AND regexp_full_match(f[4], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')),
a AS (SELECT * FROM v WHERE ts IS NOT NULL AND amount IS NOT NULL AND isfinite(amount)), g AS (SELECT key, ts // 3600000 * 3600000 AS ws, sum(amount) AS total, count(*) AS rows,
                 CAST(sum(round(amount * 100)) AS BIGINT) AS cents FROM a GROUP BY ALL)
SELECT key, epoch_ms(ws) AS window_start, epoch_ms(ws + 3600000) AS window_end, total, rows,
       (CASE WHEN cents >= 0 THEN cents // rows ELSE -((-cents) // rows) END) / 100.0 AS avg_truncated
FROM g
