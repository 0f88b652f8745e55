-- Running count per key after each word record.
WITH e AS (SELECT DISTINCT msg_partition, msg_offset, record_ts, msg_key, word FROM word_msgs
           WHERE msg_key IS NOT NULL AND word IS NOT NULL)
SELECT msg_partition, msg_offset, msg_key,
       count(*) OVER (PARTITION BY msg_key ORDER BY record_ts, msg_partition, msg_offset
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS running_count
FROM e
