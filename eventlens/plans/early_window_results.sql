-- Per class and hour: running totals every fifth arrival and at the window's last arrival.
WITH s AS (SELECT *, epoch_ms(ts_ms // 3600000 * 3600000) AS window_start, epoch_ms(ts_ms // 3600000 * 3600000 + 3600000) AS window_end FROM score_rows WHERE score IS NOT NULL), r AS (
  SELECT *, row_number() OVER w AS rn, sum(score) OVER w AS running_total,
         count(*) OVER (PARTITION BY class_name, window_start) AS cnt
  FROM s WINDOW w AS (PARTITION BY class_name, window_start ORDER BY row_id))
SELECT class_name, window_start, window_end, rn AS row_count, CAST(running_total AS BIGINT) AS running_total,
       rn = cnt AS final
FROM r WHERE rn % 5 = 0 OR rn = cnt
