-- Big and small orders with equal ids at most 60 s apart, plus unmatched rows per side.
WITH o AS (SELECT record_id, topic, arrived_at, try_cast(value AS JSON) AS j FROM order_msgs WHERE value IS NOT NULL),
p AS (SELECT record_id, topic, arrived_at, try_cast(j->>'ts' AS BIGINT) AS ts, j->>'orderId' AS order_id,
             j->>'userId' AS user_id, try_cast(j->>'goodsId' AS INT) AS goods_id,
             try_cast(j->>'price' AS BIGINT) AS price, try_cast(j->>'cityId' AS INT) AS city_id FROM o), b AS (SELECT * FROM p WHERE topic = 'big_orders' AND ts IS NOT NULL AND order_id IS NOT NULL),
s AS (SELECT * FROM p WHERE topic = 'small_orders' AND ts IS NOT NULL AND order_id IS NOT NULL)
SELECT coalesce(b.order_id, s.order_id) AS order_id,
       CASE WHEN b.record_id IS NOT NULL AND s.record_id IS NOT NULL THEN 'matched'
            WHEN s.record_id IS NULL THEN 'big_only' ELSE 'small_only' END AS status,
       b.record_id AS big_record_id, s.record_id AS small_record_id, b.ts AS big_ts, s.ts AS small_ts
FROM b FULL OUTER JOIN s ON b.order_id = s.order_id AND abs(b.ts - s.ts) <= 60000
