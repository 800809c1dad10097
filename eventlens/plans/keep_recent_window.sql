-- Per class and hour, count and total of rows within five minutes of the latest event time.
WITH s AS (SELECT *, epoch_ms(ts_ms // 3600000 * 3600000) AS window_start, epoch_ms(ts_ms // 3600000 * 3600000 + 3600000) AS window_end FROM score_rows WHERE score IS NOT NULL), r AS (SELECT *, max(ts_ms) OVER (PARTITION BY class_name, window_start) AS m FROM s)
SELECT class_name, window_start, window_end, count(*) AS kept, CAST(sum(score) AS BIGINT) AS total
FROM r WHERE ts_ms > m - 300000 GROUP BY ALL
