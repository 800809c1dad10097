-- Daily orders and revenue per good, under the name of the last change that arrived before the order.
WITH o AS (SELECT record_id, arrived_at, try_cast(value AS JSON) AS j FROM order_msgs WHERE topic = 'big_orders'),
p AS (SELECT record_id, arrived_at, try_cast(j->>'ts' AS BIGINT) AS ts, j->>'orderId' AS order_id,
             try_cast(j->>'goodsId' AS INT) AS goods_id, try_cast(j->>'price' AS BIGINT) AS price FROM o),
c AS (SELECT * FROM p WHERE ts IS NOT NULL AND order_id IS NOT NULL AND goods_id IS NOT NULL AND price IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY arrived_at, record_id) = 1),
g0 AS (SELECT record_id, arrived_at, try_cast(value AS JSON) AS j FROM goods_msgs),
g AS (SELECT record_id, arrived_at, try_cast(j->>'goodsId' AS INT) AS goods_id, j->>'goodsName' AS goods_name,
             coalesce(try_cast(j->>'isRemove' AS BOOLEAN), try_cast(j->>'remove' AS BOOLEAN), false) AS removed FROM g0),
n AS (SELECT c.*, (SELECT CASE WHEN NOT g.removed THEN g.goods_name END FROM g
                   WHERE g.goods_id = c.goods_id AND g.arrived_at <= c.arrived_at
                   ORDER BY g.arrived_at DESC, g.record_id DESC LIMIT 1) AS goods_name FROM c)
SELECT CAST(epoch_ms(ts) AS DATE) AS day, goods_id, goods_name, count(*) AS orders, CAST(sum(price) AS BIGINT) AS revenue
FROM n GROUP BY ALL
