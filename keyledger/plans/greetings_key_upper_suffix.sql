-- Upper-cased key and '2024'-suffixed message.
SELECT DISTINCT topic, msg_partition, msg_offset, upper(msg_key) AS new_key,
       message || '2024' AS message, sent_at
FROM greeting_msgs WHERE message IS NOT NULL
