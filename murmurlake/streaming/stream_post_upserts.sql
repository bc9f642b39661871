-- Each post's newest change, unless that is its deletion.
WITH
messages AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS message
    FROM firehose_messages
),
changes AS (
    SELECT message ->> 'did' AS author_id,
           message ->> '/commit/rkey' AS event_id,
           message ->> '/commit/operation' AS operation,
           try_cast(message ->> 'time_us' AS BIGINT) AS time_us,
           message ->> '/commit/record/createdAt' AS "timestamp",
           message ->> '/commit/record/text' AS text,
           message_id
    FROM messages
    WHERE (message ->> 'kind') = 'commit'
      AND (message ->> '/commit/collection') = 'app.bsky.feed.post'
      AND json_type(message, '/time_us') IN ('BIGINT', 'UBIGINT')
)
SELECT * EXCLUDE (message_id)
FROM changes
WHERE operation IN ('create', 'update', 'delete') AND author_id IS NOT NULL AND event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY author_id, event_id
                           ORDER BY time_us DESC, message_id DESC) = 1
    AND operation <> 'delete'
