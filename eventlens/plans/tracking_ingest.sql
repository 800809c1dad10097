-- Every tracking message classified by the first validation check it fails.
WITH parsed AS (SELECT record_id, value, try_cast(value AS JSON) AS j FROM track_msgs),
c AS (SELECT record_id, value, j,
             CASE WHEN json_type(j) = 'OBJECT' AND json_type(j->'basicProp') = 'OBJECT' THEN j->'basicProp' END AS bp,
             CASE WHEN json_type(j) = 'OBJECT' AND json_type(j->'properties') = 'OBJECT' THEN j->'properties' END AS pr
      FROM parsed)
SELECT record_id,
       CASE WHEN value IS NULL THEN 'null_message'
            WHEN json_type(j) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN bp IS NULL OR pr IS NULL THEN 'missing_part'
            WHEN bp->>'user_id' IS NULL THEN 'no_user'
            WHEN pr->>'_app_version' IS NULL OR pr->>'_app_version' = '' THEN 'no_version'
            ELSE 'ok' END AS status,
       bp->>'user_id' AS user_id, bp->>'event_code' AS event_code, pr->>'_app_version' AS app_version,
       CASE WHEN regexp_full_match(bp->>'_datetime', '[0-9]+') THEN try_cast(bp->>'_datetime' AS BIGINT) END AS event_ms
FROM c
