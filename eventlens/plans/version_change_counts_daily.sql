-- Version changes, distinct users and downgrades per day, app and new version.
WITH parsed AS (SELECT record_id, arrived_at, try_cast(value AS JSON) AS j FROM track_msgs),
valid AS (SELECT record_id, arrived_at, j->'basicProp' AS bp, j->'properties' AS pr FROM parsed
          WHERE json_type(j) = 'OBJECT' AND json_type(j->'basicProp') = 'OBJECT' AND json_type(j->'properties') = 'OBJECT'),
kept AS (SELECT record_id, arrived_at, bp->>'user_id' AS user_id, bp->>'_date' AS at_date, pr->>'_app_name' AS app_id,
                pr->>'_app_version' AS app_version
         FROM valid WHERE bp->>'user_id' IS NOT NULL AND pr->>'_app_version' IS NOT NULL AND pr->>'_app_version' <> ''),
seq AS (SELECT *, lag(app_version) OVER (PARTITION BY user_id ORDER BY arrived_at, record_id) AS prev,
               row_number() OVER (PARTITION BY user_id ORDER BY arrived_at, record_id) AS rn FROM kept),
ch AS (SELECT *, CASE WHEN regexp_full_match(app_version, '[0-9]+(\.[0-9]+)*') AND regexp_full_match(prev, '[0-9]+(\.[0-9]+)*')
                      THEN CAST(string_split(app_version, '.') AS BIGINT[]) < CAST(string_split(prev, '.') AS BIGINT[])
                      ELSE false END AS down
       FROM seq WHERE rn > 1 AND prev <> app_version)
SELECT at_date, app_id, app_version, count(*) AS changes, count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE down) AS downgrades
FROM ch GROUP BY ALL
