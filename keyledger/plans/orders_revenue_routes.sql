-- Revenue records of orders above 10.00 routed by type.
SELECT DISTINCT msg_partition, msg_offset,
       CASE WHEN order_type = 'GENERAL' THEN 'general_orders' ELSE 'restaurant_orders' END AS route,
       msg_key, location_id, final_amount
FROM order_events
WHERE final_amount > 10.00 AND order_type IN ('GENERAL', 'RESTAURANT')
