-- Per layer and day of arrival, the rows that erasing the inactive accounts removes and keeps.
WITH
messages AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS message
    FROM firehose_messages
),
inactive AS (
    SELECT message ->> 'did' AS erased
    FROM messages
    WHERE (message ->> 'kind') = 'account'
      AND json_type(message, '/did') = 'VARCHAR'
      AND json_type(message, '/time_us') IN ('BIGINT', 'UBIGINT')
      AND json_type(message, '/account/active') = 'BOOLEAN'
    QUALIFY row_number() OVER (
        PARTITION BY erased ORDER BY try_cast(message ->> 'time_us' AS BIGINT) DESC, message_id DESC
    ) = 1 AND (message ->> '/account/active') = 'false'
),
posts AS (
    SELECT 'bronze_events' AS table_name, author_id, kafka_timestamp FROM bronze_events
    UNION ALL SELECT 'tech_events', author_id, kafka_timestamp FROM tech_events
    UNION ALL SELECT 'sentiment_events', author_id, kafka_timestamp FROM sentiment_events
)
SELECT table_name, kafka_timestamp::DATE AS arrival_date,
       count(*) AS rows_before,
       count(erased) AS rows_erased,
       count(DISTINCT erased) AS authors_erased,
       count(*) - count(erased) AS rows_after
FROM posts LEFT JOIN inactive ON author_id = erased
GROUP BY ALL
