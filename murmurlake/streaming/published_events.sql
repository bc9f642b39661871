-- The events that ingestion publishes, without the time at which it does so.
WITH
messages AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS message
    FROM firehose_messages
)
SELECT message ->> '/commit/rkey' AS event_id,
       'bluesky' AS source,
       message ->> 'did' AS author_id,
       message ->> '/commit/record/createdAt' AS "timestamp",
       message ->> '/commit/record/text' AS text,
       message ->> '$.commit.record.langs[0]' AS language,
       NULL::VARCHAR AS url
FROM messages
WHERE (message ->> 'kind') = 'commit'
      AND (message ->> '/commit/operation') = 'create'
      AND (message ->> '/commit/record/$type') = 'app.bsky.feed.post'
      AND text <> ''
