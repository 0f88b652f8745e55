-- Size of each suffixed greeting and whether a 16384-byte sink accepts it.
WITH s AS (
  SELECT DISTINCT topic, msg_partition, msg_offset, msg_key, message || '2024' AS message
  FROM greeting_msgs
  WHERE message IS NOT NULL AND lower(message) <> 'transient error')
SELECT topic, msg_partition, msg_offset,
       (coalesce(octet_length(encode(msg_key)), 0) + octet_length(encode(message)))::BIGINT
         AS size_bytes,
       (coalesce(octet_length(encode(msg_key)), 0) + octet_length(encode(message))) <= 16384
         AS accepted
FROM s
