-- Events and distinct users per day, app and event code.
WITH parsed AS (SELECT record_id, arrived_at, msg_key, value, try_cast(value AS JSON) AS j FROM track_msgs),
valid AS (SELECT record_id, arrived_at, msg_key, j->'basicProp' AS bp, j->'properties' AS pr FROM parsed
          WHERE json_type(j) = 'OBJECT' AND json_type(j->'basicProp') = 'OBJECT' AND json_type(j->'properties') = 'OBJECT'), flat AS (
  SELECT record_id, arrived_at, bp->>'user_id' AS user_id, bp->>'event_code' AS event_code,
         CASE WHEN regexp_full_match(bp->>'_datetime', '[0-9]+') THEN try_cast(bp->>'_datetime' AS BIGINT) END AS ms,
         bp->>'_date' AS at_date, pr->>'_app_name' AS app_id, pr->>'_app_version' AS app_version,
         coalesce(nullif(pr->>'_country', ''), '未知') AS country, coalesce(nullif(pr->>'_province', ''), '未知') AS province,
         coalesce(nullif(pr->>'_model', ''), '未知') AS model, coalesce(nullif(pr->>'_os', ''), '未知') AS os
  FROM valid)
SELECT at_date, app_id, event_code, count(*) AS events, count(DISTINCT user_id) AS users FROM flat GROUP BY ALL
