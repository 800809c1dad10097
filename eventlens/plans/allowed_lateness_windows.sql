-- Hourly class sums with one hour of allowed lateness: on-time result, then one revision per accepted late row.
WITH a AS (SELECT *, max(ts_ms) OVER (ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS wm FROM score_rows), s AS (SELECT *, ts_ms // 3600000 * 3600000 AS ws, ts_ms // 3600000 * 3600000 + 3600000 - 1 AS f
          FROM a WHERE score IS NOT NULL),
c AS (SELECT *, CASE WHEN wm IS NULL OR wm < f THEN 'on' WHEN wm < f + 3600000 THEN 'late' ELSE 'drop' END AS k FROM s),
o AS (SELECT class_name, ws, count(*) AS on_rows, sum(score) AS on_total FROM c WHERE k = 'on' GROUP BY ALL),
l AS (SELECT class_name, ws, row_id, row_number() OVER w AS kk, sum(score) OVER w AS lt
      FROM c WHERE k = 'late' WINDOW w AS (PARTITION BY class_name, ws ORDER BY row_id))
SELECT class_name, epoch_ms(ws) AS window_start, epoch_ms(ws + 3600000) AS window_end, 0 AS emission,
       on_rows AS rows, CAST(on_total AS BIGINT) AS total, false AS revision FROM o
UNION ALL
SELECT l.class_name, epoch_ms(l.ws), epoch_ms(l.ws + 3600000),
       CAST(l.kk - 1 + CASE WHEN o.on_rows IS NULL THEN 0 ELSE 1 END AS INT),
       coalesce(o.on_rows, 0) + l.kk, CAST(coalesce(o.on_total, 0) + l.lt AS BIGINT), true
FROM l LEFT JOIN o ON l.class_name = o.class_name AND l.ws = o.ws
