-- Per class and hour, rows scoring at least the window mean.
WITH s AS (SELECT *, epoch_ms(ts_ms // 3600000 * 3600000) AS window_start, epoch_ms(ts_ms // 3600000 * 3600000 + 3600000) AS window_end FROM score_rows WHERE score IS NOT NULL), r AS (SELECT *, avg(score) OVER (PARTITION BY class_name, window_start) AS a FROM s)
SELECT class_name, window_start, window_end, count(*) AS kept, CAST(sum(score) AS BIGINT) AS total
FROM r WHERE score >= a GROUP BY ALL
