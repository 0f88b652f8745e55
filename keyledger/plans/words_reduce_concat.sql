-- Per key, upper-cased words joined by '-' in arrival order; a lone word as is.
WITH e AS (SELECT DISTINCT msg_partition, msg_offset, record_ts, msg_key, word FROM word_msgs
           WHERE msg_key IS NOT NULL AND word IS NOT NULL)
SELECT msg_key,
       CASE WHEN count(*) = 1 THEN min(word)
            ELSE string_agg(upper(word), '-' ORDER BY record_ts, msg_partition, msg_offset) END
         AS reduced,
       count(*)::BIGINT AS word_count
FROM e GROUP BY msg_key
