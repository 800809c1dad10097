-- Typed rows of the non-null order messages.
WITH o AS (SELECT record_id, topic, arrived_at, try_cast(value AS JSON) AS j FROM order_msgs WHERE value IS NOT NULL),
p AS (SELECT record_id, topic, arrived_at, try_cast(j->>'ts' AS BIGINT) AS ts, j->>'orderId' AS order_id,
             j->>'userId' AS user_id, try_cast(j->>'goodsId' AS INT) AS goods_id,
             try_cast(j->>'price' AS BIGINT) AS price, try_cast(j->>'cityId' AS INT) AS city_id FROM o)
SELECT record_id, topic, arrived_at, ts, order_id, user_id, goods_id, price, city_id FROM p
