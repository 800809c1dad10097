-- Messages and distinct raw values per UTC arrival day and validation outcome.
WITH parsed AS (SELECT record_id, arrived_at, value, try_cast(value AS JSON) AS j FROM track_msgs),
c AS (SELECT *, CASE WHEN json_type(j) = 'OBJECT' AND json_type(j->'basicProp') = 'OBJECT' THEN j->'basicProp' END AS bp,
             CASE WHEN json_type(j) = 'OBJECT' AND json_type(j->'properties') = 'OBJECT' THEN j->'properties' END AS pr
      FROM parsed),
s AS (SELECT CAST(make_timestamp(epoch_us(arrived_at) // 86400000000 * 86400000000) AS DATE) AS day, value,
             CASE WHEN value IS NULL THEN 'null_message'
                  WHEN json_type(j) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                  WHEN bp IS NULL OR pr IS NULL THEN 'missing_part'
                  WHEN bp->>'user_id' IS NULL THEN 'no_user'
                  WHEN pr->>'_app_version' IS NULL OR pr->>'_app_version' = '' THEN 'no_version'
                  ELSE 'ok' END AS status
      FROM c)
SELECT day, status, count(*) AS messages, count(DISTINCT value) AS distinct_values FROM s GROUP BY ALL
