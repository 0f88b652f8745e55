-- Lower-cased words of each message split at single spaces (trailing empty
-- pieces removed; an empty message gives one empty word).
WITH g AS (
  SELECT DISTINCT topic, msg_partition, msg_offset, msg_key, message FROM greeting_msgs
  WHERE message IS NOT NULL),
p AS (
  SELECT *, CASE WHEN message = '' THEN ['']
                 WHEN rtrim(message, ' ') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(message, ' '), ' ') END AS pieces
  FROM g)
SELECT topic, msg_partition, msg_offset, (i - 1)::INTEGER AS position, msg_key,
       lower(pieces[i]) AS word
FROM p, range(1, len(pieces) + 1) AS r(i)
