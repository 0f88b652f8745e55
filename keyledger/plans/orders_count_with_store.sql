-- All-time counts (no threshold) inner-joined to live stores.
WITH o AS (
  SELECT DISTINCT msg_partition, msg_offset, order_type, location_id
  FROM order_events
  WHERE order_type IN ('GENERAL', 'RESTAURANT') AND location_id IS NOT NULL
    AND final_amount IS NOT NULL),
t AS (SELECT order_type, location_id, count(*)::BIGINT AS order_count
      FROM o GROUP BY order_type, location_id),
ranked AS (
  SELECT msg_key, store,
         row_number() OVER (PARTITION BY msg_key
                            ORDER BY record_ts DESC, msg_partition DESC, msg_offset DESC) AS rn
  FROM store_updates WHERE msg_key IS NOT NULL),
s AS (SELECT msg_key, store FROM ranked WHERE rn = 1 AND store IS NOT NULL)
SELECT t.order_type, t.location_id, t.order_count, s.store
FROM t JOIN s ON t.location_id = s.msg_key
