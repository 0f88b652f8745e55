-- Per key, its words in arrival order.
WITH e AS (SELECT DISTINCT msg_partition, msg_offset, record_ts, msg_key, word FROM word_msgs
           WHERE msg_key IS NOT NULL AND word IS NOT NULL)
SELECT msg_key, list(word ORDER BY record_ts, msg_partition, msg_offset) AS value_list,
       count(*)::BIGINT AS running_count
FROM e GROUP BY msg_key
