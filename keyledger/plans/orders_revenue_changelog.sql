-- Running count and revenue per type and store after each valid order.
WITH o AS (
  SELECT DISTINCT msg_partition, msg_offset, record_ts, order_type, location_id, final_amount
  FROM order_events
  WHERE order_type IN ('GENERAL', 'RESTAURANT') AND location_id IS NOT NULL
    AND final_amount > 10.00)
SELECT msg_partition, msg_offset, order_type, location_id,
       count(*) OVER w AS running_order_count,
       (sum(final_amount) OVER w)::DECIMAL(28, 2) AS running_revenue
FROM o
WINDOW w AS (PARTITION BY order_type, location_id
             ORDER BY record_ts, msg_partition, msg_offset
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
