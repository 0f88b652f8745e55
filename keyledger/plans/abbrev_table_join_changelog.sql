-- The abbreviation-description table join after every update of either side.
WITH u AS (
  SELECT DISTINCT 'abbreviations' AS side, 0 AS side_no, msg_partition, msg_offset, msg_key,
         record_ts, {'v': abbreviation} AS a, NULL::STRUCT(v VARCHAR) AS d
  FROM abbreviations WHERE msg_key IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'descriptions', 1, msg_partition, msg_offset, msg_key, record_ts,
         NULL::STRUCT(v VARCHAR), {'v': description}
  FROM descriptions WHERE msg_key IS NOT NULL),
s AS (
  SELECT *,
         last_value(a IGNORE NULLS) OVER w AS a_now,
         last_value(d IGNORE NULLS) OVER w AS d_now
  FROM u
  WINDOW w AS (PARTITION BY msg_key ORDER BY record_ts, side_no, msg_partition, msg_offset
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT side, msg_partition, msg_offset, msg_key,
       CASE WHEN a_now.v IS NOT NULL AND d_now.v IS NOT NULL THEN a_now.v END AS abbreviation,
       CASE WHEN a_now.v IS NOT NULL AND d_now.v IS NOT NULL THEN d_now.v END AS description
FROM s
