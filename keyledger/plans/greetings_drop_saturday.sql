-- Greetings other than 'Saturday' in any case; null messages kept.
SELECT DISTINCT topic, msg_partition, msg_offset, msg_key, message FROM greeting_msgs
WHERE message IS NULL OR lower(message) <> 'saturday'
