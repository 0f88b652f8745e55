-- All 60 s window counts, latest window first, with their position.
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
w AS (SELECT *, event_ms - (event_ms % 60000) AS ws FROM v),
cnt AS (SELECT order_type, location_id, ws, count(*)::BIGINT AS order_count
        FROM w WHERE ws + 60000 + 15000 > stream_ms GROUP BY order_type, location_id, ws)
SELECT row_number() OVER (ORDER BY ws DESC, location_id DESC, order_type DESC)::BIGINT
         AS position,
       location_id, order_count, order_type, epoch_ms(ws) AS start_window,
       epoch_ms(ws + 60000) AS end_window
FROM cnt
