-- Score total per complete count window of six arrivals with the first row's student.
WITH s AS (SELECT * FROM score_rows WHERE score IS NOT NULL), n AS (SELECT *, row_number() OVER (PARTITION BY class_name ORDER BY row_id) AS rn FROM s)
SELECT class_name, CAST((rn - 1) // 6 AS INT) AS group_index, min(row_id) AS first_row_id,
       max(row_id) AS last_row_id, arg_min_null(student, rn) AS student, CAST(sum(score) AS BIGINT) AS total
FROM n GROUP BY class_name, (rn - 1) // 6 HAVING count(*) = 6
