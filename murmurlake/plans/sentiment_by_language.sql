-- Posts per language and sentiment, in display order.
SELECT language, sentiment, count(*) AS post_count,
       row_number() OVER (ORDER BY language, count(*) DESC, sentiment)::INT AS "position"
FROM sentiment_events
WHERE sentiment IS NOT NULL AND language IS NOT NULL
GROUP BY language, sentiment
