-- Score rows split into on-time and late by the watermark at arrival, with on-time hourly sums.
WITH a AS (SELECT *, max(ts_ms) OVER (ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS wm FROM score_rows), s AS (SELECT *, ts_ms // 3600000 * 3600000 AS ws,
                 CASE WHEN wm >= ts_ms // 3600000 * 3600000 + 3600000 - 1 THEN 'late' ELSE 'on_time' END AS status
          FROM a WHERE score IS NOT NULL),
t AS (SELECT class_name, ws, sum(score) AS tot FROM s WHERE status = 'on_time' GROUP BY ALL)
SELECT s.row_id, s.class_name, epoch_ms(s.ws) AS window_start, s.status,
       CASE WHEN s.status = 'on_time' THEN CAST(t.tot AS BIGINT) END AS window_total
FROM s LEFT JOIN t ON s.class_name = t.class_name AND s.ws = t.ws
