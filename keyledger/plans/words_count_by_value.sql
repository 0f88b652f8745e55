-- Word records per word; null keys count.
WITH e AS (SELECT DISTINCT msg_partition, msg_offset, word FROM word_msgs WHERE word IS NOT NULL)
SELECT word, count(*)::BIGINT AS word_count FROM e GROUP BY word
