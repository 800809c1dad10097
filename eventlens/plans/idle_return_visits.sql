-- Visit starts per message key: the first message or one after more than an hour of silence.
WITH k AS (SELECT record_id, msg_key, arrived_at,
                  lag(arrived_at) OVER (PARTITION BY msg_key ORDER BY arrived_at, record_id) AS prev
           FROM track_msgs WHERE msg_key IS NOT NULL)
SELECT record_id, msg_key, arrived_at, (epoch_us(arrived_at) - epoch_us(prev)) // 1000000 AS idle_seconds
FROM k WHERE prev IS NULL OR epoch_us(arrived_at) - epoch_us(prev) > 3600000000
