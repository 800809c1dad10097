-- Behaviour lines typed by position, with invalid lines flagged and nulled.
WITH p AS (SELECT line_id, string_split(line, ',') AS f FROM behavior_lines),
b AS (SELECT line_id, f,
        coalesce(len(f) = 5 AND regexp_full_match(f[1], '[0-9]+') AND regexp_full_match(f[2], '[0-9]+')
        AND regexp_full_match(f[3], '[0-9]+') AND regexp_full_match(f[5], '[0-9]+')
        AND try_cast(f[1] AS BIGINT) IS NOT NULL AND try_cast(f[2] AS BIGINT) IS NOT NULL
        AND try_cast(f[3] AS INT) IS NOT NULL AND try_cast(f[5] AS BIGINT) IS NOT NULL, false) AS valid
      FROM p),
v AS (SELECT line_id, CAST(f[2] AS BIGINT) AS item_id, CAST(f[3] AS INT) AS category_id, CAST(f[5] AS BIGINT) AS ts
      FROM b WHERE valid AND f[4] = 'pv')
SELECT line_id, valid,
       CASE WHEN valid THEN CAST(f[1] AS BIGINT) END AS user_id, CASE WHEN valid THEN CAST(f[2] AS BIGINT) END AS item_id,
       CASE WHEN valid THEN CAST(f[3] AS INT) END AS category_id, CASE WHEN valid THEN f[4] END AS behavior,
       CASE WHEN valid THEN epoch_ms(CAST(f[5] AS BIGINT) * 1000) END AS event_time
FROM b
