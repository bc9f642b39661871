-- Records and bytes per partition and hour.
WITH sized AS (
    SELECT topic, "partition", coalesce(octet_length(value), 0) AS size,
           to_timestamp(floor(epoch_us("timestamp") / 3600e6) * 3600) AS hour_start,
           count(*) OVER (PARTITION BY topic, "partition", floor(epoch_us("timestamp") / 60e6))
               AS in_minute
    FROM topic_records
)
SELECT topic, "partition", hour_start, count(*) AS records, sum(size)::BIGINT AS total_bytes,
       max(size) AS max_bytes, max(in_minute) AS peak_minute_records,
       count(*) / sum(count(*)) OVER (PARTITION BY topic, hour_start) AS partition_share
FROM sized
GROUP BY topic, "partition", hour_start
