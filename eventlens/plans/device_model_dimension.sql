-- Every device model once, with the first message carrying it.
WITH parsed AS (SELECT record_id, arrived_at, try_cast(value AS JSON) AS j FROM track_msgs),
u AS (SELECT record_id, arrived_at, coalesce(nullif(j->'properties'->>'_model', ''), '未知') AS model FROM parsed
      WHERE json_type(j) = 'OBJECT' AND json_type(j->'properties') = 'OBJECT'),
r AS (SELECT *, row_number() OVER (PARTITION BY model ORDER BY arrived_at, record_id) AS rk FROM u)
SELECT model AS model_id, model AS model_name, model || '&' || model AS line, record_id AS first_record_id,
       arrived_at AS first_arrived_at
FROM r WHERE rk = 1
