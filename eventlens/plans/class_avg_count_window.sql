-- Mean score per class over complete tumbling count windows of four arrivals.
WITH s AS (SELECT * FROM score_rows WHERE score IS NOT NULL), n AS (SELECT *, row_number() OVER (PARTITION BY class_name ORDER BY row_id) AS rn FROM s)
SELECT class_name, CAST((rn - 1) // 4 AS INT) AS group_index, min(row_id) AS first_row_id,
       max(row_id) AS last_row_id, avg(score) AS avg_score
FROM n GROUP BY class_name, (rn - 1) // 4 HAVING count(*) = 4
