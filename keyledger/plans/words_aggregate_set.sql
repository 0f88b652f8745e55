-- Per key, its distinct words sorted, and the count of all its records.
WITH e AS (SELECT DISTINCT msg_partition, msg_offset, record_ts, msg_key, word FROM word_msgs
           WHERE msg_key IS NOT NULL AND word IS NOT NULL)
SELECT msg_key, list_sort(list(DISTINCT word)) AS value_set, count(*)::BIGINT AS running_count
FROM e GROUP BY msg_key
