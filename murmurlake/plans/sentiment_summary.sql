-- Posts per sentiment, in display order.
SELECT sentiment, count(*) AS post_count,
       row_number() OVER (ORDER BY count(*) DESC, sentiment)::INT AS "position"
FROM sentiment_events
WHERE sentiment IS NOT NULL
GROUP BY sentiment
