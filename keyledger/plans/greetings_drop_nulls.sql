-- Greetings with a key and a message.
SELECT DISTINCT topic, msg_partition, msg_offset, msg_key, message, sent_at FROM greeting_msgs
WHERE msg_key IS NOT NULL AND message IS NOT NULL
