-- Replies and their sentiment, per technology of the post that began their thread.
WITH RECURSIVE
messages AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS message
    FROM firehose_messages
),
posts AS (
    SELECT DISTINCT ON (uri)
           'at://' || (message ->> 'did') || '/app.bsky.feed.post/' || (message ->> '/commit/rkey')
               AS uri,
           message ->> '/commit/record/reply/parent/uri' AS parent,
           message ->> '/commit/record/text' AS text
    FROM messages
    WHERE (message ->> 'kind') = 'commit'
          AND (message ->> '/commit/operation') = 'create'
          AND (message ->> '/commit/record/$type') = 'app.bsky.feed.post'
          AND uri IS NOT NULL
    ORDER BY message_id
),
reached AS (
    SELECT uri, uri AS root_uri, 0 AS depth,
           (SELECT keyword FROM tech_keywords
            WHERE technology_rank IS NOT NULL AND contains(lower(text), lower(keyword))
            ORDER BY technology_rank, keyword LIMIT 1) AS thread_technology
    FROM posts
    WHERE parent IS NULL OR parent NOT IN (SELECT uri FROM posts)
    UNION ALL
    SELECT posts.uri, root_uri, depth + 1, thread_technology
    FROM reached JOIN posts ON posts.parent = reached.uri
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
replies AS (
    SELECT thread_technology, root_uri, coalesce(sentiment, 'neutral') AS sentiment,
           EXISTS (SELECT 1 FROM tech_keywords
                   WHERE technology_rank IS NOT NULL AND contains(lower(text), lower(keyword)))
               AS is_tagged
    FROM reached JOIN posts USING (uri) LEFT JOIN labels USING (text)
    WHERE depth > 0 AND thread_technology IS NOT NULL
)
SELECT thread_technology AS technology, count(DISTINCT root_uri) AS threads, count(*) AS replies,
       count(*) FILTER (NOT is_tagged) AS untagged_replies,
       count(*) FILTER (sentiment = 'positive') AS positive,
       count(*) FILTER (sentiment = 'neutral') AS neutral,
       count(*) FILTER (sentiment = 'negative') AS negative,
       (positive - negative) / count(*) AS net_sentiment
FROM replies
GROUP BY thread_technology
