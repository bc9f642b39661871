-- The linear model's labels for Silver, with and without truncation to 512 tokens.
WITH
settings AS (SELECT * FROM (VALUES (16, true), (16, false), (64, true), (64, false))
             AS given (batch_size, truncation)),
texts AS (
    SELECT text, unnest([true, false]) AS truncation,
           regexp_extract_all(lower(text), '\p{L}+') AS tokens
    FROM (SELECT DISTINCT text FROM tech_events)
),
sums AS (
    SELECT text, truncation, is_cut,
           coalesce(sum(neutral_weight), 0) AS neu,
           coalesce(sum(negative_weight), 0) AS neg,
           coalesce(sum(positive_weight), 0) AS pos
    FROM (SELECT text, truncation, truncation AND len(tokens) > 512 AS is_cut,
                 unnest(if(truncation, tokens[:512], tokens) || [NULL]) AS term
          FROM texts)
    LEFT JOIN model_weights USING (term)
    GROUP BY ALL
),
scores AS (
    SELECT text, truncation, is_cut,
           CASE best WHEN neu THEN 'neutral' WHEN neg THEN 'negative'
                ELSE 'positive' END AS sentiment,
           1 / (exp(neu - best) + exp(neg - best) + exp(pos - best)) AS confidence
    FROM (SELECT *, greatest(neu, neg, pos) AS best FROM sums)
),
posts AS (
    SELECT scores.*, whole.sentiment AS usual
    FROM tech_events
    JOIN scores USING (text)
    JOIN (SELECT text, sentiment FROM scores WHERE NOT truncation) AS whole USING (text)
)
SELECT batch_size, truncation,
       count(sentiment) AS post_count,
       count(*) FILTER (sentiment = 'positive') AS positive,
       count(*) FILTER (sentiment = 'neutral') AS neutral,
       count(*) FILTER (sentiment = 'negative') AS negative,
       avg(confidence) AS mean_score,
       count(*) FILTER (is_cut) AS cut_posts,
       count(*) FILTER (sentiment <> usual) AS changed_labels
FROM settings LEFT JOIN posts USING (truncation)
GROUP BY ALL
