-- Per day, users who both viewed and clicked.
WITH parsed AS (SELECT record_id, arrived_at, msg_key, value, try_cast(value AS JSON) AS j FROM track_msgs),
valid AS (SELECT record_id, arrived_at, msg_key, j->'basicProp' AS bp, j->'properties' AS pr FROM parsed
          WHERE json_type(j) = 'OBJECT' AND json_type(j->'basicProp') = 'OBJECT' AND json_type(j->'properties') = 'OBJECT'), m AS (SELECT bp->>'event_code' AS event_code, bp->>'_date' AS at_date, bp->>'user_id' AS user_text,
                  CASE WHEN regexp_full_match(bp->>'user_id', '[0-9]+') THEN try_cast(bp->>'user_id' AS BIGINT) END AS member_id
           FROM valid)
SELECT at_date, member_id FROM m WHERE event_code = '_AppView' AND member_id IS NOT NULL
INTERSECT
SELECT at_date, member_id FROM m WHERE event_code = '_AppClick' AND member_id IS NOT NULL
