-- Every second arrival of a class, the score total of its last four arrivals.
WITH s AS (SELECT * FROM score_rows WHERE score IS NOT NULL), n AS (SELECT *, row_number() OVER (PARTITION BY class_name ORDER BY row_id) AS rn FROM s), r AS (SELECT *, sum(score) OVER (PARTITION BY class_name ORDER BY row_id ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS total FROM n)
SELECT class_name, rn AS row_count, row_id AS last_row_id, CAST(least(rn, 4) AS INT) AS rows, CAST(total AS BIGINT) AS total
FROM r WHERE rn % 2 = 0
