-- Users counted by the day and app of their first valid message.
WITH parsed AS (SELECT record_id, arrived_at, msg_key, value, try_cast(value AS JSON) AS j FROM track_msgs),
valid AS (SELECT record_id, arrived_at, msg_key, j->'basicProp' AS bp, j->'properties' AS pr FROM parsed
          WHERE json_type(j) = 'OBJECT' AND json_type(j->'basicProp') = 'OBJECT' AND json_type(j->'properties') = 'OBJECT'), ok AS (SELECT record_id, arrived_at, bp->>'user_id' AS user_id, bp->>'_date' AS at_date, pr->>'_app_name' AS app_id
           FROM valid WHERE bp->>'user_id' IS NOT NULL AND pr->>'_app_version' IS NOT NULL AND pr->>'_app_version' <> ''),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY arrived_at, record_id) AS rk FROM ok)
SELECT at_date, app_id, count(*) AS new_users FROM r WHERE rk = 1 GROUP BY ALL
