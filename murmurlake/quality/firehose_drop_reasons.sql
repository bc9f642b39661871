-- Firehose messages per day and outcome of ingestion.
WITH
messages AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS message
    FROM firehose_messages
),
counts AS (
    SELECT (received_at AT TIME ZONE 'UTC')::DATE AS arrival_date,
           CASE WHEN json_type(message) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN (message ->> 'kind') IS DISTINCT FROM 'commit' THEN 'not_commit'
                WHEN (message ->> '/commit/operation') IS DISTINCT FROM 'create' THEN 'not_create'
                WHEN (message ->> '/commit/record/$type') IS DISTINCT FROM 'app.bsky.feed.post'
                    THEN 'not_post'
                WHEN coalesce(message ->> '/commit/record/text', '') = '' THEN 'no_text'
                ELSE 'published' END AS outcome,
           count(*) AS messages
    FROM messages
    GROUP BY ALL
)
SELECT *, messages / sum(messages) OVER (PARTITION BY arrival_date) AS share FROM counts
