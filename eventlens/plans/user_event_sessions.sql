-- Per-user sessions of event time with a thirty-minute gap.
WITH parsed AS (SELECT record_id, arrived_at, msg_key, value, try_cast(value AS JSON) AS j FROM track_msgs),
valid AS (SELECT record_id, arrived_at, msg_key, j->'basicProp' AS bp, j->'properties' AS pr FROM parsed
          WHERE json_type(j) = 'OBJECT' AND json_type(j->'basicProp') = 'OBJECT' AND json_type(j->'properties') = 'OBJECT'), flat AS (
  SELECT record_id, arrived_at, bp->>'user_id' AS user_id, bp->>'event_code' AS event_code,
         CASE WHEN regexp_full_match(bp->>'_datetime', '[0-9]+') THEN try_cast(bp->>'_datetime' AS BIGINT) END AS ms,
         bp->>'_date' AS at_date, pr->>'_app_name' AS app_id, pr->>'_app_version' AS app_version,
         coalesce(nullif(pr->>'_country', ''), '未知') AS country, coalesce(nullif(pr->>'_province', ''), '未知') AS province,
         coalesce(nullif(pr->>'_model', ''), '未知') AS model, coalesce(nullif(pr->>'_os', ''), '未知') AS os
  FROM valid), s AS (SELECT user_id, ms FROM flat WHERE user_id IS NOT NULL AND ms IS NOT NULL),
m AS (SELECT *, max(ms) OVER (PARTITION BY user_id ORDER BY ms ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM s),
g AS (SELECT *, sum(CASE WHEN prev IS NULL OR ms > prev + 1800000 THEN 1 ELSE 0 END)
               OVER (PARTITION BY user_id ORDER BY ms ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM m)
SELECT user_id, epoch_ms(min(ms)) AS session_start, epoch_ms(max(ms) + 1800000) AS session_end, count(*) AS events,
       max(ms) - min(ms) AS duration_ms
FROM g GROUP BY user_id, sid
