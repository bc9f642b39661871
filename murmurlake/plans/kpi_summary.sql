-- The headline figures.
SELECT count(*) AS total_posts,
       count(*) FILTER (sentiment = 'positive') AS positive,
       count(*) FILTER (sentiment = 'neutral') AS neutral,
       count(*) FILTER (sentiment = 'negative') AS negative,
       100 * positive / greatest(total_posts, 1) AS positive_pct,
       100 * neutral / greatest(total_posts, 1) AS neutral_pct,
       100 * negative / greatest(total_posts, 1) AS negative_pct
FROM sentiment_events
WHERE sentiment IS NOT NULL
