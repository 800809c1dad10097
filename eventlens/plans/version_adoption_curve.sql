-- Cumulative users of each app version, and of its app since the version's first day.
WITH parsed AS (SELECT record_id, arrived_at, try_cast(value AS JSON) AS j FROM track_msgs),
valid AS (SELECT record_id, arrived_at, j->'basicProp' AS bp, j->'properties' AS pr FROM parsed
          WHERE json_type(j) = 'OBJECT' AND json_type(j->'basicProp') = 'OBJECT' AND json_type(j->'properties') = 'OBJECT'),
flat AS (SELECT record_id, arrived_at, bp->>'id' AS event_id, bp->>'user_id' AS user_id, bp->>'event_code' AS event_code,
                CASE WHEN regexp_full_match(bp->>'_datetime', '[0-9]+') THEN try_cast(bp->>'_datetime' AS BIGINT) END AS ms,
                bp->>'_date' AS at_date, pr->>'_app_name' AS app_id, pr->>'_app_version' AS app_version FROM valid),
u AS (SELECT DISTINCT app_id, app_version, user_id, CAST(try_strptime(at_date, '%Y%m%d') AS DATE) AS day FROM flat
      WHERE user_id IS NOT NULL AND app_version <> '' AND regexp_full_match(at_date, '[0-9]{8}')),
f AS (SELECT app_id, app_version, min(day) AS first_day FROM u WHERE day IS NOT NULL GROUP BY ALL),
d AS (SELECT DISTINCT app_id, day FROM u WHERE day IS NOT NULL)
SELECT f.app_id, f.app_version, d.day, CAST(d.day - f.first_day AS INT) AS day_number,
       count(DISTINCT u.user_id) FILTER (u.app_version = f.app_version) AS adopters, count(DISTINCT u.user_id) AS active_users,
       count(DISTINCT u.user_id) FILTER (u.app_version = f.app_version) / count(DISTINCT u.user_id) AS share
FROM f JOIN d ON d.app_id IS NOT DISTINCT FROM f.app_id AND d.day >= f.first_day
JOIN u ON u.app_id IS NOT DISTINCT FROM f.app_id AND u.day BETWEEN f.first_day AND d.day
GROUP BY f.app_id, f.app_version, d.day, f.first_day
