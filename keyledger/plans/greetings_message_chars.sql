-- One value per code point with 'month' appended.
WITH g AS (
  SELECT DISTINCT topic, msg_partition, msg_offset, msg_key, message FROM greeting_msgs
  WHERE message IS NOT NULL),
p AS (SELECT *, CASE WHEN message = '' THEN [''] ELSE regexp_extract_all(message, '(?s).')
                END AS chars FROM g)
SELECT topic, msg_partition, msg_offset, (i - 1)::INTEGER AS position, msg_key,
       chars[i] || 'month' AS value
FROM p, range(1, len(chars) + 1) AS r(i)
