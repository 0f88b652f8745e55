-- Orders above 10.00, each record once.
SELECT DISTINCT msg_partition, msg_offset, order_id, location_id, final_amount, order_type
FROM order_events
WHERE final_amount > 10.00
