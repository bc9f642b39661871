-- Posts and duplicates that come later than each candidate delay.
WITH timed AS (
    SELECT epoch_us(kafka_timestamp) AS arrived,
           CASE WHEN regexp_full_match("timestamp",
                         '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
                THEN epoch_us(try_cast(regexp_replace("timestamp", '(\.\d{6})\d+', '\1')
                                       AS TIMESTAMPTZ))
           END AS written,
           CASE WHEN event_id IS NOT NULL THEN min(arrived) OVER (PARTITION BY event_id) END
               AS first_arrived
    FROM (SELECT DISTINCT * FROM bronze_events)
)
SELECT delay_seconds, count(written) AS timed_rows,
       count(*) FILTER (arrived - written > delay_seconds * 1e6) AS late_rows,
       late_rows / greatest(timed_rows, 1) AS late_share,
       count(*) FILTER (arrived - first_arrived > delay_seconds * 1e6) AS late_duplicates
FROM (SELECT unnest([10, 60, 600, 3600, 86400, 604800]) AS delay_seconds) LEFT JOIN timed ON true
GROUP BY delay_seconds
