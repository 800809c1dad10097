-- Running score total per class after every third arrival.
WITH s AS (SELECT * FROM score_rows WHERE score IS NOT NULL), n AS (SELECT *, row_number() OVER (PARTITION BY class_name ORDER BY row_id) AS rn FROM s), r AS (SELECT *, sum(score) OVER (PARTITION BY class_name ORDER BY row_id) AS running_total FROM n)
SELECT class_name, rn AS row_count, row_id AS last_row_id, CAST(running_total AS BIGINT) AS running_total
FROM r WHERE rn % 3 = 0
