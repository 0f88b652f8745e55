-- Words table filtered to words longer than two characters.
WITH r AS (
  SELECT msg_key, word, record_ts,
         row_number() OVER (PARTITION BY msg_key
                            ORDER BY record_ts DESC, msg_partition DESC, msg_offset DESC) AS rn
  FROM word_msgs WHERE msg_key IS NOT NULL)
SELECT msg_key, word FROM r WHERE rn = 1 AND word IS NOT NULL AND length(word) > 2
