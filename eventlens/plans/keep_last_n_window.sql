-- Per class and hour, count and total of the two latest arrivals.
WITH s AS (SELECT *, epoch_ms(ts_ms // 3600000 * 3600000) AS window_start, epoch_ms(ts_ms // 3600000 * 3600000 + 3600000) AS window_end FROM score_rows WHERE score IS NOT NULL), r AS (SELECT *, row_number() OVER (PARTITION BY class_name, window_start ORDER BY row_id DESC) AS rk FROM s)
SELECT class_name, window_start, window_end, count(*) AS kept, CAST(sum(score) AS BIGINT) AS total
FROM r WHERE rk <= 2 GROUP BY ALL
