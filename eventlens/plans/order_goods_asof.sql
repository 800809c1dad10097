-- Every order with the goods name given by the last change arriving before it (changes first on ties).
WITH o AS (SELECT record_id, topic, arrived_at, try_cast(value AS JSON) AS j FROM order_msgs WHERE value IS NOT NULL),
p AS (SELECT record_id, topic, arrived_at, try_cast(j->>'ts' AS BIGINT) AS ts, j->>'orderId' AS order_id,
             j->>'userId' AS user_id, try_cast(j->>'goodsId' AS INT) AS goods_id,
             try_cast(j->>'price' AS BIGINT) AS price, try_cast(j->>'cityId' AS INT) AS city_id FROM o), g0 AS (SELECT record_id, arrived_at, try_cast(value AS JSON) AS j FROM goods_msgs),
g AS (SELECT record_id, arrived_at, try_cast(j->>'goodsId' AS INT) AS goods_id, j->>'goodsName' AS goods_name,
             coalesce(try_cast(j->>'isRemove' AS BOOLEAN), try_cast(j->>'remove' AS BOOLEAN), false) AS removed
      FROM g0 WHERE goods_id IS NOT NULL)
SELECT p.record_id, p.order_id, p.goods_id,
       (SELECT CASE WHEN NOT g.removed THEN g.goods_name END FROM g
        WHERE g.goods_id = p.goods_id AND g.arrived_at <= p.arrived_at
        ORDER BY g.arrived_at DESC, g.record_id DESC LIMIT 1) AS goods_name
FROM p
