-- Each Silver post's positive and negative words, and the verdict that they give.
WITH
lists AS (
    SELECT list(lower(term)) FILTER (polarity = 'positive') AS good,
           list(lower(term)) FILTER (polarity = 'negative') AS bad
    FROM sentiment_lexicon
),
hits AS (
    SELECT topic, "partition", "offset", event_id,
           len(list_filter(tokens, lambda token: list_contains(good, token)))::INT AS positive_hits,
           len(list_filter(tokens, lambda token: list_contains(bad, token)))::INT AS negative_hits
    FROM (SELECT *, regexp_extract_all(lower(text), '\p{L}+') AS tokens FROM tech_events), lists
)
SELECT *,
       CASE sign(positive_hits - negative_hits)
            WHEN 1 THEN 'positive' WHEN -1 THEN 'negative' ELSE 'neutral' END AS sentiment,
       CASE WHEN positive_hits = negative_hits THEN 0.5
            ELSE greatest(positive_hits, negative_hits) / (positive_hits + negative_hits)
       END AS sentiment_score
FROM hits
