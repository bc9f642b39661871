-- Posts per technology and sentiment when created, and after their newest change.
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
           message ->> '/commit/record/text' AS text,
           message_id
    FROM messages
    WHERE (message ->> 'kind') = 'commit'
      AND (message ->> '/commit/collection') = 'app.bsky.feed.post'
      AND json_type(message, '/time_us') IN ('BIGINT', 'UBIGINT')
),
posts AS (
    SELECT *, (SELECT keyword FROM tech_keywords
               WHERE technology_rank IS NOT NULL AND contains(lower(text), lower(keyword))
               ORDER BY technology_rank, keyword LIMIT 1) AS technology
    FROM changes
    WHERE operation IN ('create', 'update', 'delete')
),
sums AS (
    SELECT text,
           coalesce(sum(neutral_weight), 0) AS neu,
           coalesce(sum(negative_weight), 0) AS neg,
           coalesce(sum(positive_weight), 0) AS pos
    FROM (SELECT text, unnest(regexp_extract_all(lower(text), '\p{L}+') || [NULL]) AS term
          FROM (SELECT DISTINCT text FROM posts))
    LEFT JOIN model_weights USING (term)
    GROUP BY text
),
labels AS (
    SELECT text, CASE greatest(neu, neg, pos) WHEN neu THEN 'neutral' WHEN neg THEN 'negative'
                      ELSE 'positive' END AS sentiment
    FROM sums
),
labelled AS (SELECT * FROM posts LEFT JOIN labels USING (text)),
created AS (
    SELECT DISTINCT ON (author_id, event_id) * FROM labelled
    WHERE operation = 'create' ORDER BY time_us, message_id
),
latest AS (
    SELECT DISTINCT ON (author_id, event_id) * FROM labelled ORDER BY time_us DESC, message_id DESC
),
fates AS (
    SELECT created AS old, latest AS new, latest.operation = 'delete' AS gone,
           NOT gone AND (created.technology IS DISTINCT FROM latest.technology
                         OR created.sentiment <> latest.sentiment) AS moved
    FROM created JOIN latest USING (author_id, event_id)
)
SELECT technology, sentiment, count(*) FILTER (NOT is_new) AS created_posts,
       count(*) FILTER (gone) AS deleted, count(*) FILTER (moved AND NOT is_new) AS edited_away,
       count(*) FILTER (is_new) AS edited_in,
       created_posts - deleted - edited_away + edited_in AS current_posts
FROM (SELECT old.technology, old.sentiment, gone, moved, false AS is_new FROM fates
      UNION ALL
      SELECT new.technology, new.sentiment, gone, moved, true FROM fates WHERE moved)
WHERE technology IS NOT NULL
GROUP BY technology, sentiment
