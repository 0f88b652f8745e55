-- Each abbreviation with its key's live description at the event's time.
WITH l AS (SELECT DISTINCT msg_partition, msg_offset, msg_key, abbreviation, record_ts
       FROM abbreviations WHERE msg_key IS NOT NULL AND abbreviation IS NOT NULL),
u AS (
  SELECT msg_key, epoch_ms(record_ts) AS t, 1 AS side, msg_partition, msg_offset,
         NULL::STRUCT(v VARCHAR) AS val, abbreviation FROM l
  UNION ALL
  SELECT msg_key, epoch_ms(record_ts), 0, msg_partition, msg_offset,
         {'v': description}, NULL FROM descriptions WHERE msg_key IS NOT NULL),
s AS (
  SELECT *, last_value(val IGNORE NULLS) OVER (
              PARTITION BY msg_key ORDER BY t, side, msg_partition, msg_offset
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cur
  FROM u)
SELECT DISTINCT msg_partition, msg_offset, msg_key, abbreviation, cur.v AS description
FROM s WHERE side = 1 AND cur.v IS NOT NULL
