-- Share of each day's active users active again the next day.
WITH parsed AS (SELECT record_id, arrived_at, msg_key, value, try_cast(value AS JSON) AS j FROM track_msgs),
valid AS (SELECT record_id, arrived_at, msg_key, j->'basicProp' AS bp, j->'properties' AS pr FROM parsed
          WHERE json_type(j) = 'OBJECT' AND json_type(j->'basicProp') = 'OBJECT' AND json_type(j->'properties') = 'OBJECT'), m AS (SELECT bp->>'event_code' AS event_code, bp->>'_date' AS at_date, bp->>'user_id' AS user_text,
                  CASE WHEN regexp_full_match(bp->>'user_id', '[0-9]+') THEN try_cast(bp->>'user_id' AS BIGINT) END AS member_id
           FROM valid), d AS (SELECT DISTINCT CAST(try_strptime(at_date, '%Y%m%d') AS DATE) AS day, member_id FROM m
          WHERE member_id IS NOT NULL AND regexp_full_match(at_date, '[0-9]{8}') AND try_strptime(at_date, '%Y%m%d') IS NOT NULL),
a AS (SELECT day, count(*) AS active FROM d GROUP BY 1),
r AS (SELECT x.day, count(*) AS retained FROM d x JOIN d y ON y.day = x.day + 1 AND y.member_id = x.member_id GROUP BY 1)
SELECT a.day, a.active, coalesce(r.retained, 0) AS retained, coalesce(r.retained, 0) / a.active AS rate
FROM a LEFT JOIN r USING (day)
