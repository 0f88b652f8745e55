-- All-time count of RESTAURANT orders above 10.00 at LOC-00042.
WITH o AS (
  SELECT DISTINCT msg_partition, msg_offset, order_type, location_id, final_amount
  FROM order_events
  WHERE order_type IN ('GENERAL', 'RESTAURANT') AND location_id IS NOT NULL
    AND final_amount > 10.00),
t AS (SELECT order_type, location_id, count(*)::BIGINT AS order_count,
             sum(final_amount)::DECIMAL(28, 2) AS revenue
      FROM o GROUP BY order_type, location_id)
SELECT location_id, order_count FROM t
WHERE order_type = 'RESTAURANT' AND location_id = 'LOC-00042'
