-- Per class, the first arrival and a deadline five milliseconds after its event time.
SELECT class_name, min(row_id) AS first_row_id, arg_min(ts_ms, row_id) AS first_ts_ms,
       arg_min(ts_ms, row_id) + 5 AS deadline_ms
FROM score_rows GROUP BY class_name
