-- The ten languages with most scored posts.
SELECT language, row_number() OVER (ORDER BY count(*) DESC, language)::INT AS "position",
       count(*) FILTER (sentiment = 'positive') AS positive,
       count(*) FILTER (sentiment = 'neutral') AS neutral,
       count(*) FILTER (sentiment = 'negative') AS negative,
       count(*) AS total
FROM sentiment_events
WHERE language IS NOT NULL AND sentiment IS NOT NULL
GROUP BY language
QUALIFY "position" <= 10
