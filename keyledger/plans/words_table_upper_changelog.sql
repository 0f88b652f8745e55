-- Every table update upper-cased; deletions pass through.
SELECT DISTINCT msg_partition, msg_offset, msg_key, record_ts, upper(word) AS word_upper
FROM word_msgs WHERE msg_key IS NOT NULL
