-- Daily orders, buyers and revenue per segment. A buyer is in a segment if their last change before the order
-- is an add with no clear after it.
WITH o AS (SELECT record_id, arrived_at, try_cast(value AS JSON) AS j FROM order_msgs WHERE topic = 'big_orders'),
p AS (SELECT record_id, arrived_at, try_cast(j->>'ts' AS BIGINT) AS ts, j->>'orderId' AS order_id, j->>'userId' AS user_id,
             try_cast(j->>'price' AS BIGINT) AS price FROM o),
c AS (SELECT * FROM p WHERE ts BETWEEN -62135596800000 AND 253402300799999 AND order_id IS NOT NULL AND user_id IS NOT NULL AND price IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY arrived_at, record_id) = 1),
e AS (SELECT set_key, member_id, lower(action) AS act, changed_at, (epoch_us(changed_at)::HUGEINT * 1000000000 + change_id) AS at
      FROM cohort_changes),
l AS (SELECT c.record_id, e.set_key, max(e.at) AS at, arg_max(e.act, e.at) AS act
      FROM c JOIN e ON e.member_id::VARCHAR = c.user_id AND e.changed_at <= epoch_ms(c.ts)
      WHERE e.act IN ('add', 'remove') AND e.member_id >= 0 GROUP BY ALL),
m AS (SELECT l.record_id, l.set_key FROM l JOIN c USING (record_id)
      WHERE l.act = 'add' AND NOT EXISTS (SELECT 1 FROM e WHERE e.act = 'clear' AND e.set_key = l.set_key AND e.at > l.at
                                          AND e.changed_at <= epoch_ms(c.ts)))
SELECT CAST(epoch_ms(c.ts) AS DATE) AS day, m.set_key, count(*) AS orders, count(DISTINCT c.user_id) AS buyers,
       CAST(sum(c.price) AS BIGINT) AS revenue
FROM c LEFT JOIN m USING (record_id) GROUP BY ALL
