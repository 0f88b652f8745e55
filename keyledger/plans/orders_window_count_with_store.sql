-- Final 3 s window counts (no grace, no threshold) with the store as of the window end.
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
w AS (SELECT *, event_ms - (event_ms % 3000) AS ws FROM v),
m AS (SELECT order_type, max(event_ms) AS max_ms FROM v GROUP BY order_type),
c AS (
  SELECT w.order_type, location_id, ws, count(*)::BIGINT AS order_count
  FROM w JOIN m USING (order_type)
  WHERE ws + 3000 > stream_ms AND ws + 3000 <= m.max_ms
  GROUP BY w.order_type, location_id, ws),
s AS (
  SELECT c.order_type, c.location_id, c.ws, u.store,
         row_number() OVER (PARTITION BY c.order_type, c.location_id, c.ws
                            ORDER BY u.record_ts DESC, u.msg_partition DESC,
                                     u.msg_offset DESC) AS rn
  FROM c JOIN store_updates u
    ON u.msg_key = c.location_id AND epoch_ms(u.record_ts) <= c.ws + 3000)
SELECT c.order_type, c.location_id, (to_timestamp(0) + to_milliseconds(c.ws)) AS window_start,
       (to_timestamp(0) + to_milliseconds(c.ws + 3000)) AS window_end, c.order_count, s.store
FROM c JOIN s ON s.order_type = c.order_type AND s.location_id = c.location_id
 AND s.ws = c.ws AND s.rn = 1
WHERE s.store IS NOT NULL
