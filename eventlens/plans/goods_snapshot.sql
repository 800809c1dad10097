-- Current goods: the last change per good in arrival order, removed goods left out.
WITH g0 AS (SELECT record_id, arrived_at, try_cast(value AS JSON) AS j FROM goods_msgs),
g AS (SELECT record_id, arrived_at, try_cast(j->>'goodsId' AS INT) AS goods_id, j->>'goodsName' AS goods_name,
             coalesce(try_cast(j->>'isRemove' AS BOOLEAN), try_cast(j->>'remove' AS BOOLEAN), false) AS removed
      FROM g0 WHERE goods_id IS NOT NULL), r AS (SELECT *, row_number() OVER (PARTITION BY goods_id ORDER BY arrived_at DESC, record_id DESC) AS rk FROM g)
SELECT goods_id, goods_name, record_id AS last_record_id FROM r WHERE rk = 1 AND NOT removed
