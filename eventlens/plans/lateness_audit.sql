-- Every score row with the watermark in force at its arrival (delay zero, all classes).
WITH a AS (SELECT *, max(ts_ms) OVER (ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS wm FROM score_rows)
SELECT row_id, class_name, ts_ms, wm, CASE WHEN wm IS NOT NULL THEN ts_ms <= wm END AS behind FROM a
