-- Streaming greetings job: its final output equals the batch job.
SELECT DISTINCT topic, msg_partition, msg_offset, msg_key, upper(message) AS message, sent_at
FROM greeting_msgs
WHERE msg_key IS NOT NULL AND message IS NOT NULL AND message <> 'Transient Error'
