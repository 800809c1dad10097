-- Periods in which each good was present under one name.
WITH g0 AS (SELECT record_id, arrived_at, try_cast(value AS JSON) AS j FROM goods_msgs),
g AS (SELECT record_id, arrived_at, try_cast(j->>'goodsId' AS INT) AS goods_id, j->>'goodsName' AS goods_name,
             coalesce(try_cast(j->>'isRemove' AS BOOLEAN), try_cast(j->>'remove' AS BOOLEAN), false) AS removed
      FROM g0 WHERE goods_id IS NOT NULL),
p AS (SELECT *, coalesce(lag(removed) OVER w, true) AS was_removed, lag(goods_name) OVER w AS old_name FROM g
      WINDOW w AS (PARTITION BY goods_id ORDER BY arrived_at, record_id)),
t AS (SELECT * FROM p WHERE removed <> was_removed OR (NOT removed AND goods_name IS DISTINCT FROM old_name)),
n AS (SELECT *, lead(arrived_at) OVER (PARTITION BY goods_id ORDER BY arrived_at, record_id) AS valid_to FROM t)
SELECT record_id, goods_id, goods_name, arrived_at AS valid_from, valid_to FROM n WHERE NOT removed
