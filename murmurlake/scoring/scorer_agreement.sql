-- Agreement and Cohen's kappa of the linear model and the word list with the stored labels.
WITH
posts AS (
    SELECT language, text, sentiment AS stored FROM sentiment_events
    WHERE sentiment IN ('positive', 'neutral', 'negative')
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
listed AS (
    SELECT DISTINCT lower(term) AS term, if(polarity = 'positive', 1, -1) AS vote
    FROM sentiment_lexicon
    WHERE polarity IN ('positive', 'negative')
),
votes AS (
    SELECT text, ['negative', 'neutral', 'positive'][2 + sign(coalesce(sum(vote), 0))] AS sentiment
    FROM (SELECT text, unnest(regexp_extract_all(lower(text), '\p{L}+') || [NULL]) AS term
          FROM (SELECT DISTINCT text FROM posts))
    LEFT JOIN listed USING (term)
    GROUP BY text
),
shares AS (
    SELECT language, scorer, count(*) AS post_count, avg((sentiment = stored)::INT) AS agreement,
           avg((sentiment = 'positive')::INT) * avg((stored = 'positive')::INT)
           + avg((sentiment = 'neutral')::INT) * avg((stored = 'neutral')::INT)
           + avg((sentiment = 'negative')::INT) * avg((stored = 'negative')::INT) AS chance
    FROM posts
    JOIN (SELECT *, 'linear' AS scorer FROM labels UNION ALL SELECT *, 'lexicon' FROM votes)
        USING (text)
    GROUP BY ALL
)
SELECT * EXCLUDE (chance), (agreement - chance) / nullif(1 - chance, 0) AS kappa
FROM shares
