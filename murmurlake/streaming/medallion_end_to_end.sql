-- The four marts, computed straight from the firehose.
WITH
messages AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS message
    FROM firehose_messages
),
events AS (
    SELECT message_id,
           message ->> '/commit/rkey' AS event_id,
           message ->> '/commit/record/createdAt' AS "timestamp",
           message ->> '/commit/record/text' AS text,
           message ->> '$.commit.record.langs[0]' AS language
    FROM messages
    WHERE (message ->> 'kind') = 'commit'
          AND (message ->> '/commit/operation') = 'create'
          AND (message ->> '/commit/record/$type') = 'app.bsky.feed.post'
),
posts AS (
    SELECT DISTINCT ON (event_id) *
    FROM events
    WHERE trim(text, ' ') <> ''
          AND EXISTS (SELECT 1 FROM tech_keywords WHERE contains(lower(text), lower(keyword)))
    ORDER BY message_id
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
scores AS (
    SELECT text,
           CASE best WHEN neu THEN 'neutral' WHEN neg THEN 'negative'
                ELSE 'positive' END AS sentiment,
           1 / (exp(neu - best) + exp(neg - best) + exp(pos - best)) AS sentiment_score
    FROM (SELECT *, greatest(neu, neg, pos) AS best FROM sums)
),
scored AS (SELECT * FROM posts JOIN scores USING (text)),
keyed AS (
    SELECT *, 'sentiment_summary' AS mart, 'all' AS group_key FROM scored
    UNION ALL
    SELECT *, 'sentiment_by_language', language FROM scored
    UNION ALL
    SELECT *, 'sentiment_over_time',
           CASE WHEN regexp_matches("timestamp", '^\d{4}-\d\d-\d\d') AND "timestamp" >= '0001'
                THEN try_cast(left("timestamp", 10) AS DATE) END::VARCHAR
    FROM scored
    UNION ALL
    SELECT *, 'technology_trends',
           (SELECT keyword FROM tech_keywords
            WHERE technology_rank IS NOT NULL AND contains(lower(text), lower(keyword))
            ORDER BY technology_rank, keyword LIMIT 1)
    FROM scored
)
SELECT mart, group_key, sentiment, count(*) AS post_count
FROM keyed
WHERE group_key IS NOT NULL
GROUP BY ALL
