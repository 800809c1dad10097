-- Daily active users as the union of the day's event-code sets.
WITH parsed AS (SELECT record_id, arrived_at, msg_key, value, try_cast(value AS JSON) AS j FROM track_msgs),
valid AS (SELECT record_id, arrived_at, msg_key, j->'basicProp' AS bp, j->'properties' AS pr FROM parsed
          WHERE json_type(j) = 'OBJECT' AND json_type(j->'basicProp') = 'OBJECT' AND json_type(j->'properties') = 'OBJECT'), m AS (SELECT bp->>'event_code' AS event_code, bp->>'_date' AS at_date, bp->>'user_id' AS user_text,
                  CASE WHEN regexp_full_match(bp->>'user_id', '[0-9]+') THEN try_cast(bp->>'user_id' AS BIGINT) END AS member_id
           FROM valid), d AS (SELECT DISTINCT at_date, member_id FROM m WHERE member_id IS NOT NULL)
SELECT at_date, count(*) AS users, CAST(sum(member_id) AS BIGINT) AS checksum, min(member_id) AS min_member,
       max(member_id) AS max_member
FROM d GROUP BY at_date
