-- One row per code point, keyed by the upper-cased key.
WITH g AS (
  SELECT DISTINCT topic, msg_partition, msg_offset, msg_key, message FROM greeting_msgs
  WHERE msg_key IS NOT NULL AND message IS NOT NULL),
p AS (SELECT *, CASE WHEN message = '' THEN [''] ELSE regexp_extract_all(message, '(?s).')
                END AS chars FROM g)
SELECT topic, msg_partition, msg_offset, (i - 1)::INTEGER AS position,
       upper(msg_key) AS new_key, chars[i] AS ch
FROM p, range(1, len(chars) + 1) AS r(i)
