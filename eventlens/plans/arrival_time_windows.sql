-- Messages per ten-minute window of arrival time.
SELECT make_timestamp(epoch_us(arrived_at) // 600000000 * 600000000) AS window_start,
       make_timestamp(epoch_us(arrived_at) // 600000000 * 600000000 + 600000000) AS window_end,
       count(*) AS messages, count(*) FILTER (WHERE value IS NULL) AS null_values, count(DISTINCT msg_key) AS distinct_keys
FROM track_msgs GROUP BY 1, 2
