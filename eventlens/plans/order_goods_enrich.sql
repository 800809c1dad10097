-- Every order with the name of its good in the final goods dimension.
WITH o AS (SELECT record_id, topic, arrived_at, try_cast(value AS JSON) AS j FROM order_msgs WHERE value IS NOT NULL),
p AS (SELECT record_id, topic, arrived_at, try_cast(j->>'ts' AS BIGINT) AS ts, j->>'orderId' AS order_id,
             j->>'userId' AS user_id, try_cast(j->>'goodsId' AS INT) AS goods_id,
             try_cast(j->>'price' AS BIGINT) AS price, try_cast(j->>'cityId' AS INT) AS city_id FROM o), g0 AS (SELECT record_id, arrived_at, try_cast(value AS JSON) AS j FROM goods_msgs),
g AS (SELECT record_id, arrived_at, try_cast(j->>'goodsId' AS INT) AS goods_id, j->>'goodsName' AS goods_name,
             coalesce(try_cast(j->>'isRemove' AS BOOLEAN), try_cast(j->>'remove' AS BOOLEAN), false) AS removed
      FROM g0 WHERE goods_id IS NOT NULL), r AS (SELECT *, row_number() OVER (PARTITION BY goods_id ORDER BY arrived_at DESC, record_id DESC) AS rk FROM g),
d AS (SELECT goods_id, goods_name FROM r WHERE rk = 1 AND NOT removed)
SELECT p.record_id, p.order_id, p.goods_id, d.goods_name FROM p LEFT JOIN d ON p.goods_id = d.goods_id
