-- Sessions per class where each row carries its own gap.
WITH s AS (SELECT class_name, ts_ms, CAST(gap_ms AS BIGINT) AS gap, score FROM score_rows WHERE score IS NOT NULL AND gap_ms IS NOT NULL),
m AS (SELECT *, max(ts_ms + gap) OVER (PARTITION BY class_name ORDER BY ts_ms, ts_ms + gap ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM s),
g AS (SELECT *, sum(CASE WHEN prev_end IS NULL OR ts_ms > prev_end THEN 1 ELSE 0 END) OVER (PARTITION BY class_name ORDER BY ts_ms, ts_ms + gap ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM m)
SELECT class_name, epoch_ms(min(ts_ms)) AS session_start, epoch_ms(max(ts_ms + gap)) AS session_end,
       count(*) AS rows, CAST(sum(score) AS BIGINT) AS total FROM g GROUP BY class_name, sid
