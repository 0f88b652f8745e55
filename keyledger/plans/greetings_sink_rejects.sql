-- Suffixed greetings over 16384 bytes (key plus message, UTF-8).
WITH s AS (
  SELECT DISTINCT topic, msg_partition, msg_offset, msg_key, message || '2024' AS message
  FROM greeting_msgs
  WHERE message IS NOT NULL AND lower(message) <> 'transient error')
SELECT topic, msg_partition, msg_offset, msg_key,
       (coalesce(octet_length(encode(msg_key)), 0) + octet_length(encode(message)))::BIGINT
         AS size_bytes
FROM s
WHERE coalesce(octet_length(encode(msg_key)), 0) + octet_length(encode(message)) > 16384
