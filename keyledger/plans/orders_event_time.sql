-- Event time of each order record, with the partition-time fallback.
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
  FROM e)
SELECT msg_partition, msg_offset, order_id, (to_timestamp(0) + to_milliseconds(event_ms)) AS event_ts,
       ordered_at IS NULL AS is_fallback
FROM t
