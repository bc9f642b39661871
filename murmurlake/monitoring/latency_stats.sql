-- Daily statistics of the three legs of latency.
WITH
timed AS (
    SELECT (kafka_timestamp AT TIME ZONE 'UTC')::DATE AS arrival_date,
           CASE WHEN regexp_full_match("timestamp",
                         '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
                THEN epoch_us(try_cast(regexp_replace("timestamp", '(\.\d{6})\d+', '\1')
                                       AS TIMESTAMPTZ))
           END AS written,
           CASE WHEN regexp_full_match(ingested_at,
                         '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
                THEN epoch_us(try_cast(regexp_replace(ingested_at, '(\.\d{6})\d+', '\1')
                                       AS TIMESTAMPTZ))
           END AS ingested,
           epoch_us(kafka_timestamp) AS arrived
    FROM bronze_events
),
legs AS (
    SELECT arrival_date, unnest(['source', 'transport', 'total']) AS leg,
           unnest([ingested - written, arrived - ingested, arrived - written]) AS latency
    FROM timed
)
SELECT arrival_date, leg, count(*) AS measured, count(*) FILTER (latency < 0) AS below_zero,
       min(latency) AS min_us, list(latency ORDER BY latency)[(count(*) + 1) // 2] AS median_us,
       max(latency) AS max_us, avg(latency) AS mean_us
FROM legs
WHERE latency IS NOT NULL
GROUP BY arrival_date, leg
