-- Words re-keyed by their first character.
SELECT DISTINCT msg_partition, msg_offset, substring(word, 1, 1) AS new_key, word, msg_key
FROM word_msgs WHERE word IS NOT NULL AND word <> ''
