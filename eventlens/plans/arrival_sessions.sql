-- Per message key, sessions of arrival time with a ten-second gap.
WITH s AS (SELECT msg_key, epoch_us(arrived_at) AS us FROM track_msgs WHERE msg_key IS NOT NULL),
m AS (SELECT *, max(us) OVER (PARTITION BY msg_key ORDER BY us ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM s),
g AS (SELECT *, sum(CASE WHEN prev IS NULL OR us > prev + 10000000 THEN 1 ELSE 0 END)
               OVER (PARTITION BY msg_key ORDER BY us ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM m)
SELECT msg_key, make_timestamp(min(us)) AS session_start, make_timestamp(max(us) + 10000000) AS session_end,
       count(*) AS messages
FROM g GROUP BY msg_key, sid
