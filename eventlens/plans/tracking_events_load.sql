-- Unique tracking events, each with the day it happened.
WITH parsed AS (SELECT record_id, arrived_at, try_cast(value AS JSON) AS j FROM track_msgs),
valid AS (SELECT record_id, arrived_at, j->'basicProp' AS bp, j->'properties' AS pr FROM parsed
          WHERE json_type(j) = 'OBJECT' AND json_type(j->'basicProp') = 'OBJECT' AND json_type(j->'properties') = 'OBJECT'),
flat AS (SELECT record_id, arrived_at, bp->>'id' AS event_id, bp->>'user_id' AS user_id, bp->>'event_code' AS event_code,
                CASE WHEN regexp_full_match(bp->>'_datetime', '[0-9]+') THEN try_cast(bp->>'_datetime' AS BIGINT) END AS ms,
                bp->>'_date' AS at_date, pr->>'_app_name' AS app_id, pr->>'_app_version' AS app_version FROM valid),
r AS (SELECT *, row_number() OVER (PARTITION BY coalesce('i' || event_id, 'r' || record_id) ORDER BY arrived_at, record_id) AS k FROM flat)
SELECT record_id, event_id, CAST(epoch_ms(ms) AS DATE) AS event_day, epoch_ms(ms) AS event_time, user_id, event_code, app_id, app_version
FROM r WHERE k = 1
