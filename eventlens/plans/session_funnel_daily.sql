-- Users who started an app, then viewed, then clicked within one session, by the day of the start.
WITH parsed AS (SELECT record_id, arrived_at, try_cast(value AS JSON) AS j FROM track_msgs),
valid AS (SELECT record_id, arrived_at, j->'basicProp' AS bp, j->'properties' AS pr FROM parsed
          WHERE json_type(j) = 'OBJECT' AND json_type(j->'basicProp') = 'OBJECT' AND json_type(j->'properties') = 'OBJECT'),
flat AS (SELECT record_id, arrived_at, bp->>'id' AS event_id, bp->>'user_id' AS user_id, bp->>'event_code' AS event_code,
                CASE WHEN regexp_full_match(bp->>'_datetime', '[0-9]+') THEN try_cast(bp->>'_datetime' AS BIGINT) END AS ms,
                bp->>'_date' AS at_date, pr->>'_app_name' AS app_id, pr->>'_app_version' AS app_version FROM valid),
m AS (SELECT *, lag(ms) OVER (PARTITION BY user_id ORDER BY ms) AS prev FROM flat WHERE user_id IS NOT NULL AND ms IS NOT NULL),
g AS (SELECT *, sum(CASE WHEN prev IS NULL OR ms > prev + 1800000 THEN 1 ELSE 0 END)
               OVER (PARTITION BY user_id ORDER BY ms RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM m),
s AS (SELECT DISTINCT user_id, sid, app_id, at_date, ms FROM g WHERE event_code = '_AppStart'),
v AS (SELECT DISTINCT user_id, sid, app_id, ms FROM g WHERE event_code = '_AppView'),
c AS (SELECT user_id, sid, app_id, max(ms) AS ms FROM g WHERE event_code = '_AppClick' GROUP BY ALL),
steps AS (SELECT s.at_date, s.app_id, s.user_id, bool_or(v.ms IS NOT NULL) AS viewed, bool_or(c.ms IS NOT NULL) AS clicked
          FROM s LEFT JOIN v ON v.user_id = s.user_id AND v.sid = s.sid AND v.app_id IS NOT DISTINCT FROM s.app_id AND v.ms > s.ms
          LEFT JOIN c ON c.user_id = v.user_id AND c.sid = v.sid AND c.app_id IS NOT DISTINCT FROM v.app_id AND c.ms > v.ms
          GROUP BY ALL)
SELECT at_date, app_id, count(*) AS started, count(*) FILTER (viewed) AS viewed, count(*) FILTER (clicked) AS clicked
FROM steps GROUP BY at_date, app_id
