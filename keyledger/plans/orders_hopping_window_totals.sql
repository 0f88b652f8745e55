-- Count and revenue per 3 s window advancing every 1 s; no grace, no threshold.
WITH d AS (SELECT DISTINCT ON (msg_partition, msg_offset) * FROM order_events),
e AS (
  SELECT *, epoch_us(ordered_at) // 1000 + 21600000 AS own_ms, epoch_ms(record_ts) AS rec_ms,
         row_number() OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS rn
  FROM d),
t AS (
  -- Without an order time: the greatest event time before it in its partition,
  -- or its own log time when it is the partition's first record.
  SELECT *, coalesce(own_ms, CASE WHEN rn = 1 THEN rec_ms ELSE
              max(coalesce(own_ms, CASE WHEN rn = 1 THEN rec_ms END))
                OVER (PARTITION BY msg_partition ORDER BY msg_offset
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END) AS event_ms
  FROM e),
v AS (
  SELECT *, max(event_ms) OVER (PARTITION BY order_type
                                ORDER BY record_ts, msg_partition, msg_offset
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_ms
  FROM t
  WHERE order_type IN ('GENERAL', 'RESTAURANT') AND location_id IS NOT NULL
    AND final_amount IS NOT NULL),
w AS (SELECT v.*, ws FROM v,
        generate_series(event_ms - (event_ms % 1000) - 2000, event_ms - (event_ms % 1000), 1000)
          AS g(ws))
SELECT order_type, location_id, (to_timestamp(0) + to_milliseconds(ws)) AS window_start, (to_timestamp(0) + to_milliseconds(ws + 3000)) AS window_end,
       count(*)::BIGINT AS order_count, sum(final_amount)::DECIMAL(28, 2) AS revenue
FROM w WHERE ws + 3000 > stream_ms
GROUP BY order_type, location_id, ws
