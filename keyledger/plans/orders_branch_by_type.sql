-- Orders above 10.00 in the general or restaurant branch; other types dropped.
SELECT DISTINCT msg_partition, msg_offset, order_id, location_id, final_amount,
       CASE WHEN order_type = 'GENERAL' THEN 'general' ELSE 'restaurant' END AS branch
FROM order_events
WHERE final_amount > 10.00 AND order_type IN ('GENERAL', 'RESTAURANT')
