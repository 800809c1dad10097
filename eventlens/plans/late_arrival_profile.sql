-- Per topic and hour, messages that arrived more than an hour after their event time.
WITH t AS (SELECT topic, arrived_at, try_cast(value AS JSON) AS j FROM track_msgs),
m AS (SELECT topic, arrived_at, CASE WHEN json_type(j) = 'OBJECT' AND json_type(j->'basicProp') = 'OBJECT' AND json_type(j->'properties') = 'OBJECT'
             AND regexp_full_match(j->'basicProp'->>'_datetime', '[0-9]+') THEN try_cast(j->'basicProp'->>'_datetime' AS BIGINT) END AS ms FROM t
      UNION ALL SELECT topic, arrived_at, try_cast(try_cast(value AS JSON)->>'ts' AS BIGINT) FROM order_msgs),
r AS (SELECT topic, arrived_at, CASE WHEN ms BETWEEN -62135596800000 AND 253402300799999 THEN ms END AS ms FROM m)
SELECT topic, date_trunc('hour', arrived_at) AS hour_start, count(*) AS messages, count(ms) AS timed,
       count(*) FILTER (epoch_us(arrived_at) - ms * 1000 > 3600000000) AS late,
       CASE WHEN count(ms) > 0 THEN count(*) FILTER (epoch_us(arrived_at) - ms * 1000 > 3600000000) / count(ms) END AS late_share
FROM r GROUP BY 1, 2
