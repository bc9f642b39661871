-- Every post that can be reached from a root, by walking down one reply at a time.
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
)
SELECT * FROM reached
