-- Record counts at each stage of the order flow.
WITH r AS (SELECT DISTINCT msg_partition, msg_offset, final_amount, order_type FROM order_events),
c AS (
  SELECT (SELECT count(*) FROM order_events) AS records_read,
         count(*) AS records_distinct,
         count(*) FILTER (WHERE final_amount > 10.00) AS above_threshold,
         count(*) FILTER (WHERE final_amount > 10.00 AND order_type = 'GENERAL') AS general,
         count(*) FILTER (WHERE final_amount > 10.00 AND order_type = 'RESTAURANT') AS restaurant
  FROM r)
SELECT records_read::BIGINT AS records_read, records_distinct::BIGINT AS records_distinct,
       above_threshold::BIGINT AS above_threshold, general::BIGINT AS general,
       restaurant::BIGINT AS restaurant,
       (above_threshold - general - restaurant)::BIGINT AS unmatched
FROM c
