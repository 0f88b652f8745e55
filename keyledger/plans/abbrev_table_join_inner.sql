-- Keys live in both final tables.
WITH a AS (
  SELECT msg_key, abbreviation FROM (
    SELECT msg_key, abbreviation,
           row_number() OVER (PARTITION BY msg_key
                              ORDER BY record_ts DESC, msg_partition DESC, msg_offset DESC) AS rn
    FROM abbreviations WHERE msg_key IS NOT NULL) WHERE rn = 1 AND abbreviation IS NOT NULL),
d AS (
  SELECT msg_key, description FROM (
    SELECT msg_key, description,
           row_number() OVER (PARTITION BY msg_key
                              ORDER BY record_ts DESC, msg_partition DESC, msg_offset DESC) AS rn
    FROM descriptions WHERE msg_key IS NOT NULL) WHERE rn = 1 AND description IS NOT NULL)
SELECT a.msg_key, a.abbreviation, d.description FROM a JOIN d ON a.msg_key = d.msg_key
