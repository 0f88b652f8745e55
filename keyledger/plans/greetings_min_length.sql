-- Greetings longer than five characters.
SELECT DISTINCT topic, msg_partition, msg_offset, msg_key, message FROM greeting_msgs
WHERE length(message) > 5
