-- Version-change facts: per user, each kept message whose app version differs
-- from the user's previous kept message in arrival order.
WITH parsed AS (
  SELECT record_id, arrived_at, try_cast(value AS JSON) AS j FROM track_msgs
), valid AS (
  SELECT record_id, arrived_at, j->'basicProp' AS bp, j->'properties' AS pr FROM parsed
  WHERE json_type(j) = 'OBJECT' AND json_type(j->'basicProp') = 'OBJECT'
    AND json_type(j->'properties') = 'OBJECT'
), kept AS (
  SELECT record_id, arrived_at, bp->>'user_id' AS user_id, bp->>'_date' AS at_date,
         CASE WHEN regexp_full_match(bp->>'_datetime', '[0-9]+')
              THEN lpad(CAST((try_cast(bp->>'_datetime' AS BIGINT) % 86400000) // 3600000 AS VARCHAR), 2, '0')
         END AS hour,
         pr->>'_app_name' AS app_id, pr->>'_app_version' AS app_version,
         coalesce(nullif(pr->>'_country', ''), '未知') AS country,
         coalesce(nullif(pr->>'_province', ''), '未知') AS province
  FROM valid
  WHERE bp->>'user_id' IS NOT NULL AND pr->>'_app_version' IS NOT NULL AND pr->>'_app_version' <> ''
), seq AS (
  SELECT *, lag(app_version) OVER (PARTITION BY user_id ORDER BY arrived_at, record_id) AS prev,
         row_number() OVER (PARTITION BY user_id ORDER BY arrived_at, record_id) AS rn
  FROM kept
)
SELECT record_id, at_date, hour, app_id, app_version, country, province, user_id,
       concat_ws(',', coalesce(at_date, 'null'), coalesce(hour, 'null'), coalesce(app_id, 'null'),
                 coalesce(app_version, 'null'), coalesce(country, 'null'), coalesce(province, 'null'),
                 coalesce(user_id, 'null')) AS line
FROM seq
WHERE rn > 1 AND prev <> app_version
