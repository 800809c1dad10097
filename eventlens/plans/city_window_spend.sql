-- Spend, orders and distinct users per city and five-minute window.
WITH o AS (SELECT record_id, topic, arrived_at, try_cast(value AS JSON) AS j FROM order_msgs WHERE value IS NOT NULL),
p AS (SELECT record_id, topic, arrived_at, try_cast(j->>'ts' AS BIGINT) AS ts, j->>'orderId' AS order_id,
             j->>'userId' AS user_id, try_cast(j->>'goodsId' AS INT) AS goods_id,
             try_cast(j->>'price' AS BIGINT) AS price, try_cast(j->>'cityId' AS INT) AS city_id FROM o), b AS (SELECT * FROM p WHERE topic = 'big_orders' AND ts IS NOT NULL AND city_id IS NOT NULL AND price IS NOT NULL)
SELECT epoch_ms(ts // 300000 * 300000) AS window_start, epoch_ms(ts // 300000 * 300000 + 300000) AS window_end,
       city_id, CAST(sum(price) AS BIGINT) AS spend, count(*) AS orders, count(DISTINCT user_id) AS users
FROM b GROUP BY ALL
