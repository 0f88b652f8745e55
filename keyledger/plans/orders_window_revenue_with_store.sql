-- Every update of the 15 s window revenue (5 s grace) with the store as of
-- the order's event time.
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
    AND final_amount IS NOT NULL AND final_amount > 10.00),
w AS (SELECT *, event_ms - (event_ms % 15000) AS ws FROM v),
c AS (
  SELECT msg_partition, msg_offset, order_type, location_id, ws, event_ms,
         count(*) OVER x AS order_count,
         (sum(final_amount) OVER x)::DECIMAL(28, 2) AS revenue
  FROM w WHERE ws + 15000 + 5000 > stream_ms
  WINDOW x AS (PARTITION BY order_type, location_id, ws
               ORDER BY record_ts, msg_partition, msg_offset
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
s AS (
  SELECT c.msg_partition, c.msg_offset, u.store,
         row_number() OVER (PARTITION BY c.msg_partition, c.msg_offset
                            ORDER BY u.record_ts DESC, u.msg_partition DESC,
                                     u.msg_offset DESC) AS rn
  FROM c JOIN store_updates u
    ON u.msg_key = c.location_id AND epoch_ms(u.record_ts) <= c.event_ms)
SELECT c.msg_partition, c.msg_offset, c.order_type, c.location_id, (to_timestamp(0) + to_milliseconds(c.ws)) AS window_start,
       (to_timestamp(0) + to_milliseconds(c.ws + 15000)) AS window_end, c.order_count, c.revenue, s.store
FROM c JOIN s ON s.msg_partition = c.msg_partition AND s.msg_offset = c.msg_offset AND s.rn = 1
WHERE s.store IS NOT NULL
