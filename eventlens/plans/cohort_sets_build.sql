-- Exact user-id sets per event code and day with size, bounds, checksum and rejected ids.
WITH parsed AS (SELECT record_id, arrived_at, msg_key, value, try_cast(value AS JSON) AS j FROM track_msgs),
valid AS (SELECT record_id, arrived_at, msg_key, j->'basicProp' AS bp, j->'properties' AS pr FROM parsed
          WHERE json_type(j) = 'OBJECT' AND json_type(j->'basicProp') = 'OBJECT' AND json_type(j->'properties') = 'OBJECT'), m AS (SELECT bp->>'event_code' AS event_code, bp->>'_date' AS at_date, bp->>'user_id' AS user_text,
                  CASE WHEN regexp_full_match(bp->>'user_id', '[0-9]+') THEN try_cast(bp->>'user_id' AS BIGINT) END AS member_id
           FROM valid), k AS (SELECT coalesce(event_code, 'null') || '|' || coalesce(at_date, 'null') AS set_key, user_text, member_id FROM m),
d AS (SELECT DISTINCT set_key, member_id FROM k WHERE member_id IS NOT NULL),
st AS (SELECT set_key, count(*) AS card, min(member_id) AS mn, max(member_id) AS mx, sum(member_id) AS cs FROM d GROUP BY 1),
rj AS (SELECT set_key, count(*) AS rejected FROM k WHERE user_text IS NOT NULL AND member_id IS NULL GROUP BY 1)
SELECT set_key, coalesce(card, 0) AS cardinality, mn AS min_member, mx AS max_member,
       CAST(coalesce(cs, 0) AS BIGINT) AS checksum, coalesce(rejected, 0) AS rejected
FROM st FULL JOIN rj USING (set_key)
