-- The hundred largest valid amounts, ties by line id.
WITH p AS (SELECT line_id, string_split(line, ',') AS f FROM amount_lines),
v AS (SELECT line_id, f[1] AS key, try_cast(f[2] AS BIGINT) AS ts, f[3] AS name, try_cast(f[4] AS DOUBLE) AS amount
      FROM p WHERE len(f) = 4 AND regexp_full_match(f[2], '[0-9]+')
        AND regexp_full_match(f[4], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')),
a AS (SELECT * FROM v WHERE ts IS NOT NULL AND amount IS NOT NULL AND isfinite(amount)), r AS (SELECT *, row_number() OVER (ORDER BY amount DESC, line_id) AS rk FROM a)
SELECT CAST(rk AS INT) AS rank, line_id, key, ts, amount FROM r WHERE rk <= 100
