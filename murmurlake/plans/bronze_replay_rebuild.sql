-- The first qualifying copy of each id, scored by the linear model.
WITH
posts AS (
    SELECT DISTINCT ON (event_id) *
    FROM bronze_events
    WHERE trim(text, ' ') <> ''
          AND EXISTS (SELECT 1 FROM tech_keywords WHERE contains(lower(text), lower(keyword)))
    ORDER BY kafka_timestamp, topic, "partition", "offset"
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
)
SELECT * FROM posts JOIN scores USING (text)
