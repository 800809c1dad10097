-- Per app version, changes to it with a crash of the same user and app in the day before and in the day after.
WITH parsed AS (SELECT record_id, arrived_at, try_cast(value AS JSON) AS j FROM track_msgs),
valid AS (SELECT record_id, arrived_at, j->'basicProp' AS bp, j->'properties' AS pr FROM parsed
          WHERE json_type(j) = 'OBJECT' AND json_type(j->'basicProp') = 'OBJECT' AND json_type(j->'properties') = 'OBJECT'),
flat AS (SELECT record_id, arrived_at, bp->>'user_id' AS user_id, bp->>'event_code' AS event_code, pr->>'_app_name' AS app_id,
                pr->>'_app_version' AS app_version,
                CASE WHEN regexp_full_match(bp->>'_datetime', '[0-9]+') THEN try_cast(bp->>'_datetime' AS BIGINT) END AS ms
         FROM valid WHERE bp->>'user_id' IS NOT NULL),
s AS (SELECT *, lag(app_version) OVER (PARTITION BY user_id ORDER BY arrived_at, record_id) AS prev FROM flat WHERE app_version <> ''),
c AS (SELECT * FROM s WHERE prev <> app_version AND ms BETWEEN 0 AND 253402300799999),
x AS (SELECT user_id, app_id, ms FROM flat WHERE event_code = '_Crash' AND ms BETWEEN 0 AND 253402300799999)
SELECT app_id, app_version, count(*) AS changes,
       count(*) FILTER (EXISTS (SELECT 1 FROM x WHERE x.user_id = c.user_id AND x.app_id IS NOT DISTINCT FROM c.app_id
                                AND x.ms >= c.ms - 86400000 AND x.ms < c.ms)) AS crashed_before,
       count(*) FILTER (EXISTS (SELECT 1 FROM x WHERE x.user_id = c.user_id AND x.app_id IS NOT DISTINCT FROM c.app_id
                                AND x.ms >= c.ms AND x.ms < c.ms + 86400000)) AS crashed_after
FROM c GROUP BY 1, 2
