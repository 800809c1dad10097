-- Student names per class and hour in arrival order, each after a dashed separator line.
WITH s AS (SELECT *, epoch_ms(ts_ms // 3600000 * 3600000) AS window_start,
                  epoch_ms(ts_ms // 3600000 * 3600000 + 3600000) AS window_end
           FROM score_rows WHERE student IS NOT NULL)
SELECT class_name, window_start, window_end,
       string_agg('---------' || chr(10) || student, '' ORDER BY row_id) AS names, count(*) AS name_count
FROM s GROUP BY ALL
