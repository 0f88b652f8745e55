-- Both greeting topics, each record once.
SELECT DISTINCT topic, msg_partition, msg_offset, msg_key, message, sent_at FROM greeting_msgs
