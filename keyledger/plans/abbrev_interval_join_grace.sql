-- Pairs within 5 s with 2 s grace: records arrive in time order, so none expires.
WITH l AS (SELECT DISTINCT msg_partition, msg_offset, msg_key, abbreviation, record_ts
       FROM abbreviations WHERE msg_key IS NOT NULL AND abbreviation IS NOT NULL),
r AS (SELECT DISTINCT msg_partition, msg_offset, msg_key, description, record_ts
      FROM descriptions WHERE msg_key IS NOT NULL AND description IS NOT NULL),
p AS (
  SELECT l.msg_partition AS l_partition, l.msg_offset AS l_offset,
         r.msg_partition AS r_partition, r.msg_offset AS r_offset, l.msg_key,
         l.abbreviation, r.description
  FROM l JOIN r ON l.msg_key = r.msg_key
   AND abs(epoch_ms(l.record_ts) - epoch_ms(r.record_ts)) <= 5000)
SELECT * FROM p
