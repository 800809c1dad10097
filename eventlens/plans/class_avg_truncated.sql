-- Integer-truncated mean score over complete count windows of three arrivals.
WITH s AS (SELECT * FROM score_rows WHERE score IS NOT NULL), n AS (SELECT *, row_number() OVER (PARTITION BY class_name ORDER BY row_id) AS rn FROM s)
SELECT class_name, CAST((rn - 1) // 3 AS INT) AS group_index, min(row_id) AS first_row_id,
       max(row_id) AS last_row_id, CAST(trunc(sum(score) / 3) AS DOUBLE) AS avg_truncated
FROM n GROUP BY class_name, (rn - 1) // 3 HAVING count(*) = 3
