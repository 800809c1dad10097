-- The three most viewed items per category and UTC day.
WITH p AS (SELECT line_id, string_split(line, ',') AS f FROM behavior_lines),
b AS (SELECT line_id, f,
        coalesce(len(f) = 5 AND regexp_full_match(f[1], '[0-9]+') AND regexp_full_match(f[2], '[0-9]+')
        AND regexp_full_match(f[3], '[0-9]+') AND regexp_full_match(f[5], '[0-9]+')
        AND try_cast(f[1] AS BIGINT) IS NOT NULL AND try_cast(f[2] AS BIGINT) IS NOT NULL
        AND try_cast(f[3] AS INT) IS NOT NULL AND try_cast(f[5] AS BIGINT) IS NOT NULL, false) AS valid
      FROM p),
v AS (SELECT line_id, CAST(f[2] AS BIGINT) AS item_id, CAST(f[3] AS INT) AS category_id, CAST(f[5] AS BIGINT) AS ts
      FROM b WHERE valid AND f[4] = 'pv'), c AS (SELECT CAST(epoch_ms(ts * 1000) AS DATE) AS day, category_id, item_id, count(*) AS views FROM v GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY day, category_id ORDER BY views DESC, item_id) AS rk FROM c)
SELECT day, category_id, CAST(rk AS INT) AS rank, item_id, views FROM r WHERE rk <= 3
