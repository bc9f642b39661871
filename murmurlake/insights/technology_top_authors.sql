-- The ten authors with most posts per technology.
SELECT keyword AS technology, author_id,
       row_number() OVER (PARTITION BY keyword ORDER BY count(*) DESC, author_id)::INT
           AS "position",
       count(*) AS post_count, count(DISTINCT text) AS distinct_texts,
       count(*) / sum(count(*)) OVER (PARTITION BY keyword) AS share,
       avg(CASE sentiment WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 ELSE 0 END)
           AS net_sentiment
FROM sentiment_events
JOIN tech_keywords ON technology_rank IS NOT NULL AND contains(lower(text), lower(keyword))
WHERE author_id IS NOT NULL AND sentiment IS NOT NULL
GROUP BY keyword, author_id
QUALIFY "position" <= 10
