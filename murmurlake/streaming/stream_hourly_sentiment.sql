-- Timely posts per UTC hour of writing.
WITH timed AS (
    SELECT *,
           CASE WHEN regexp_full_match("timestamp",
                         '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
                THEN epoch_us(try_cast(regexp_replace("timestamp", '(\.\d{6})\d+', '\1')
                                       AS TIMESTAMPTZ))
           END AS written
    FROM sentiment_events
    WHERE sentiment IS NOT NULL
)
SELECT to_timestamp(floor(written / 3600e6) * 3600) AS window_start,
       count(*) AS post_count,
       count(*) FILTER (sentiment = 'positive') AS positive,
       count(*) FILTER (sentiment = 'neutral') AS neutral,
       count(*) FILTER (sentiment = 'negative') AS negative
FROM timed
WHERE epoch_us(kafka_timestamp) - written BETWEEN -300000000 AND 3600000000
GROUP BY ALL
