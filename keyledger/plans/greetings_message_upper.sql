-- Upper-cased messages.
SELECT DISTINCT topic, msg_partition, msg_offset, msg_key, upper(message) AS message, sent_at
FROM greeting_msgs
