-- Count and revenue per type and store over record-anchored sliding windows
-- of 3 s, both ends inclusive, on event time (valid orders, no threshold).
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
v AS (SELECT * FROM t WHERE order_type IN ('GENERAL', 'RESTAURANT')
        AND location_id IS NOT NULL AND final_amount IS NOT NULL),
starts AS (
  SELECT DISTINCT order_type, location_id, event_ms - 3000 AS ws FROM v
  UNION
  SELECT DISTINCT order_type, location_id, event_ms + 1 AS ws FROM v)
SELECT s.order_type, s.location_id, (to_timestamp(0) + to_milliseconds(s.ws)) AS window_start,
       (to_timestamp(0) + to_milliseconds(s.ws + 3000)) AS window_end, count(*)::BIGINT AS order_count,
       sum(v.final_amount)::DECIMAL(28, 2) AS revenue
FROM starts s JOIN v ON v.order_type = s.order_type AND v.location_id = s.location_id
 AND v.event_ms BETWEEN s.ws AND s.ws + 3000
GROUP BY s.order_type, s.location_id, s.ws
