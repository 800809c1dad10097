-- One row per user over tracking, orders, item views and segments.
WITH parsed AS (SELECT record_id, arrived_at, try_cast(value AS JSON) AS j FROM track_msgs),
valid AS (SELECT record_id, arrived_at, j->'basicProp' AS bp, j->'properties' AS pr FROM parsed
          WHERE json_type(j) = 'OBJECT' AND json_type(j->'basicProp') = 'OBJECT' AND json_type(j->'properties') = 'OBJECT'),
ev AS (SELECT record_id, arrived_at, bp->>'user_id' AS user_id, pr->>'_app_version' AS app_version,
              CASE WHEN regexp_full_match(bp->>'_datetime', '[0-9]+') THEN try_cast(bp->>'_datetime' AS BIGINT) END AS ms
       FROM valid QUALIFY row_number() OVER (PARTITION BY coalesce('i' || (bp->>'id'), 'r' || record_id) ORDER BY arrived_at, record_id) = 1),
t AS (SELECT user_id, count(*) AS events, epoch_ms(max(ms) FILTER (ms <= 253402300799999)) AS last_seen FROM ev GROUP BY 1),
v AS (SELECT user_id, app_version FROM ev WHERE app_version <> ''
      QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY arrived_at DESC, record_id DESC) = 1),
o0 AS (SELECT record_id, arrived_at, try_cast(value AS JSON) AS j FROM order_msgs WHERE topic = 'big_orders'),
o1 AS (SELECT record_id, arrived_at, try_cast(j->>'ts' AS BIGINT) AS ts, j->>'orderId' AS order_id, j->>'userId' AS user_id,
              try_cast(j->>'price' AS BIGINT) AS price FROM o0),
o2 AS (SELECT * FROM o1 WHERE ts BETWEEN -62135596800000 AND 253402300799999 AND order_id IS NOT NULL AND user_id IS NOT NULL AND price IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY arrived_at, record_id) = 1),
o AS (SELECT user_id, count(*) AS orders, CAST(sum(price) AS BIGINT) AS spend FROM o2 GROUP BY 1),
b0 AS (SELECT string_split(line, ',') AS f FROM behavior_lines),
b AS (SELECT CAST(CAST(f[1] AS BIGINT) AS VARCHAR) AS user_id, count(*) AS views FROM b0
      WHERE len(f) = 5 AND f[4] = 'pv' AND regexp_full_match(f[1], '[0-9]+') AND regexp_full_match(f[2], '[0-9]+')
        AND regexp_full_match(f[3], '[0-9]+') AND regexp_full_match(f[5], '[0-9]+') AND try_cast(f[1] AS BIGINT) IS NOT NULL
        AND try_cast(f[2] AS BIGINT) IS NOT NULL AND try_cast(f[3] AS INT) IS NOT NULL AND try_cast(f[5] AS BIGINT) IS NOT NULL GROUP BY 1),
c AS (SELECT change_id, set_key, member_id, lower(action) AS act FROM cohort_changes),
cl AS (SELECT set_key, max(change_id) AS cid FROM c WHERE act = 'clear' GROUP BY 1),
e AS (SELECT c.set_key, c.member_id, arg_max(act, change_id) AS act FROM c LEFT JOIN cl USING (set_key)
      WHERE act IN ('add', 'remove') AND member_id >= 0 AND (cid IS NULL OR change_id > cid) GROUP BY 1, 2),
s AS (SELECT CAST(member_id AS VARCHAR) AS user_id, count(*) AS segments FROM e WHERE act = 'add' GROUP BY 1),
u AS (SELECT user_id FROM t UNION SELECT user_id FROM o UNION SELECT user_id FROM b UNION SELECT user_id FROM s)
SELECT user_id, coalesce(events, 0) AS events, last_seen, app_version, coalesce(orders, 0) AS orders, coalesce(spend, 0) AS spend,
       coalesce(views, 0) AS views, coalesce(segments, 0) AS segments
FROM u LEFT JOIN t USING (user_id) LEFT JOIN v USING (user_id) LEFT JOIN o USING (user_id) LEFT JOIN b USING (user_id) LEFT JOIN s USING (user_id)
WHERE user_id <> ''
