-- Per class and hour, rows not trailing the last arrival's score by 50 or more.
WITH s AS (SELECT *, epoch_ms(ts_ms // 3600000 * 3600000) AS window_start, epoch_ms(ts_ms // 3600000 * 3600000 + 3600000) AS window_end FROM score_rows WHERE score IS NOT NULL), r AS (SELECT *, arg_max(score, row_id) OVER (PARTITION BY class_name, window_start) AS last FROM s)
SELECT class_name, window_start, window_end, count(*) AS kept, CAST(sum(score) AS BIGINT) AS total
FROM r WHERE NOT (last - score >= 50) GROUP BY ALL
