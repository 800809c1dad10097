-- Daily events, distinct users and crashes per day and app.
WITH parsed AS (SELECT try_cast(value AS JSON) AS j FROM track_msgs),
valid AS (SELECT j->'basicProp' AS bp, j->'properties' AS pr FROM parsed
          WHERE json_type(j) = 'OBJECT' AND json_type(j->'basicProp') = 'OBJECT' AND json_type(j->'properties') = 'OBJECT')
SELECT bp->>'_date' AS at_date, pr->>'_app_name' AS app_id, count(*) AS events, count(DISTINCT bp->>'user_id') AS users,
       count(*) FILTER (WHERE bp->>'event_code' = '_Crash') AS crashes
FROM valid GROUP BY ALL
