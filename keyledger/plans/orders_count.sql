-- Valid orders above 10.00 per type and store.
WITH o AS (
  SELECT DISTINCT msg_partition, msg_offset, order_type, location_id
  FROM order_events
  WHERE order_type IN ('GENERAL', 'RESTAURANT') AND location_id IS NOT NULL
    AND final_amount > 10.00)
SELECT order_type, location_id, count(*)::BIGINT AS order_count
FROM o GROUP BY order_type, location_id
