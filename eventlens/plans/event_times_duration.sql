-- Tracking events and their time span per day, app and event code.
WITH parsed AS (SELECT record_id, try_cast(value AS JSON) AS j FROM track_msgs),
valid AS (SELECT j->'basicProp' AS bp, j->'properties' AS pr FROM parsed
          WHERE json_type(j) = 'OBJECT' AND json_type(j->'basicProp') = 'OBJECT' AND json_type(j->'properties') = 'OBJECT'),
f AS (SELECT bp->>'_date' AS at_date, pr->>'_app_name' AS app_id, bp->>'event_code' AS event_code, bp->>'user_id' AS user_id,
             CASE WHEN regexp_full_match(bp->>'_datetime', '[0-9]+') THEN try_cast(bp->>'_datetime' AS BIGINT) END AS ms
      FROM valid)
SELECT at_date, app_id, event_code, count(*) AS events, count(DISTINCT user_id) AS users,
       epoch_ms(min(ms)) AS first_event_time, epoch_ms(max(ms)) AS last_event_time,
       (max(ms) - min(ms)) // 1000 AS span_seconds
FROM f GROUP BY ALL
