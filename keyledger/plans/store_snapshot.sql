-- Latest store value per key; tombstones delete, null keys skipped.
WITH ranked AS (
  SELECT msg_key, store, record_ts,
         row_number() OVER (PARTITION BY msg_key
                            ORDER BY record_ts DESC, msg_partition DESC, msg_offset DESC) AS rn
  FROM store_updates WHERE msg_key IS NOT NULL)
SELECT msg_key AS location_id, store, record_ts AS updated_ts
FROM ranked WHERE rn = 1 AND store IS NOT NULL
