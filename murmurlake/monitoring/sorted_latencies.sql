-- Each day's latencies from writing to arrival in ascending order, to judge estimates by.
WITH timed AS (
    SELECT *,
           CASE WHEN regexp_full_match("timestamp",
                         '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
                THEN epoch_us(try_cast(regexp_replace("timestamp", '(\.\d{6})\d+', '\1')
                                       AS TIMESTAMPTZ))
           END AS written
    FROM bronze_events
)
SELECT (kafka_timestamp AT TIME ZONE 'UTC')::DATE AS arrival_date,
       list_sort(list(epoch_us(kafka_timestamp) - written)) AS latencies
FROM timed
WHERE written IS NOT NULL
GROUP BY ALL
