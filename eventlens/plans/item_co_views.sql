-- For each item, the ten others that most of its viewers viewed too.
WITH p AS (SELECT line_id, string_split(line, ',') AS f FROM behavior_lines),
b AS (SELECT line_id, f,
        coalesce(len(f) = 5 AND regexp_full_match(f[1], '[0-9]+') AND regexp_full_match(f[2], '[0-9]+')
        AND regexp_full_match(f[3], '[0-9]+') AND regexp_full_match(f[5], '[0-9]+')
        AND try_cast(f[1] AS BIGINT) IS NOT NULL AND try_cast(f[2] AS BIGINT) IS NOT NULL
        AND try_cast(f[3] AS INT) IS NOT NULL AND try_cast(f[5] AS BIGINT) IS NOT NULL, false) AS valid
      FROM p),
v AS (SELECT line_id, CAST(f[1] AS BIGINT) AS user_id, CAST(f[2] AS BIGINT) AS item_id, CAST(f[3] AS INT) AS category_id, CAST(f[5] AS BIGINT) AS ts
      FROM b WHERE valid AND f[4] = 'pv'),
d AS (SELECT DISTINCT user_id, item_id FROM v),
c AS (SELECT a.item_id, b.item_id AS other_item_id, count(*) AS users FROM d a JOIN d b USING (user_id)
      WHERE a.item_id <> b.item_id GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY users DESC, other_item_id) AS rk FROM c)
SELECT item_id, CAST(rk AS INT) AS rank, other_item_id, users FROM r WHERE rk <= 10
