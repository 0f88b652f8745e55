-- Word records per key in record-anchored 5 s sliding windows, both ends inclusive.
WITH e AS (SELECT DISTINCT msg_partition, msg_offset, record_ts, msg_key, word FROM word_msgs
           WHERE msg_key IS NOT NULL AND word IS NOT NULL),
p AS (SELECT msg_key, epoch_ms(record_ts) AS t FROM e),
starts AS (SELECT DISTINCT msg_key, t - 5000 AS ws FROM p
           UNION SELECT DISTINCT msg_key, t + 1 AS ws FROM p)
SELECT s.msg_key, (to_timestamp(0) + to_milliseconds(s.ws)) AS window_start,
       (to_timestamp(0) + to_milliseconds(s.ws + 5000)) AS window_end,
       count(*)::BIGINT AS word_count
FROM starts s JOIN p ON p.msg_key = s.msg_key AND p.t BETWEEN s.ws AND s.ws + 5000
GROUP BY s.msg_key, s.ws
