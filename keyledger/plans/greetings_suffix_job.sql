-- Greetings other than the poison text in any case, with '2024' appended.
SELECT DISTINCT topic, msg_partition, msg_offset, msg_key, message || '2024' AS message, sent_at
FROM greeting_msgs
WHERE message IS NOT NULL AND lower(message) <> 'transient error'
