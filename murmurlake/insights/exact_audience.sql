-- The exact numbers of authors that the sketches estimate.
WITH mentions AS (
    SELECT keyword AS technology, author_id,
           (kafka_timestamp AT TIME ZONE 'UTC')::DATE AS arrival_date,
           date_trunc('week', kafka_timestamp AT TIME ZONE 'UTC')::DATE AS monday,
           min(arrival_date) OVER (PARTITION BY keyword) AS first_day
    FROM sentiment_events
    JOIN tech_keywords ON technology_rank IS NOT NULL AND contains(lower(text), lower(keyword))
    WHERE author_id IS NOT NULL
)
SELECT technology, grain, period_start, count(*) AS post_count, count(DISTINCT author_id) AS authors
FROM (SELECT *, unnest(['day', 'week', 'all']) AS grain,
             unnest([arrival_date, monday, first_day]) AS period_start
      FROM mentions)
GROUP BY ALL
