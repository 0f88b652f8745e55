-- Word records per key in 5 s windows advancing every 3 s.
WITH e AS (SELECT DISTINCT msg_partition, msg_offset, record_ts, msg_key, word FROM word_msgs
           WHERE msg_key IS NOT NULL AND word IS NOT NULL),
w AS (SELECT msg_key, ws FROM e, generate_series(
        epoch_ms(record_ts) - 5000 - ((epoch_ms(record_ts) - 5000) % 3000) + 3000,
        epoch_ms(record_ts) - (epoch_ms(record_ts) % 3000), 3000) AS g(ws))
SELECT msg_key, (to_timestamp(0) + to_milliseconds(ws)) AS window_start,
       (to_timestamp(0) + to_milliseconds(ws + 5000)) AS window_end,
       count(*)::BIGINT AS word_count
FROM w GROUP BY msg_key, ws
