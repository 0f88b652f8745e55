-- Word records per key.
WITH e AS (SELECT DISTINCT msg_partition, msg_offset, record_ts, msg_key, word FROM word_msgs
           WHERE msg_key IS NOT NULL AND word IS NOT NULL)
SELECT msg_key, count(*)::BIGINT AS word_count FROM e GROUP BY msg_key
