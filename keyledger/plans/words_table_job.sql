-- Changelog of the filtered, upper-cased words table.
SELECT DISTINCT msg_partition, msg_offset, msg_key, record_ts,
       CASE WHEN length(word) > 2 THEN upper(word) END AS word_out
FROM word_msgs WHERE msg_key IS NOT NULL
