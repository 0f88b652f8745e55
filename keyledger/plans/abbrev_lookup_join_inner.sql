-- Abbreviation events looked up in the final description table; hits only.
WITH l AS (SELECT DISTINCT msg_partition, msg_offset, msg_key, abbreviation, record_ts
       FROM abbreviations WHERE msg_key IS NOT NULL AND abbreviation IS NOT NULL),
d AS (
  SELECT msg_key, description FROM (
    SELECT msg_key, description,
           row_number() OVER (PARTITION BY msg_key
                              ORDER BY record_ts DESC, msg_partition DESC, msg_offset DESC) AS rn
    FROM descriptions WHERE msg_key IS NOT NULL) WHERE rn = 1 AND description IS NOT NULL)
SELECT l.msg_partition, l.msg_offset, l.msg_key, l.abbreviation, d.description
FROM l JOIN d ON l.msg_key = d.msg_key
