-- Pairs of technologies that posts mention together.
WITH
posts AS MATERIALIZED (
    SELECT *, row_number() OVER () AS post, count(*) OVER () AS all_posts
    FROM sentiment_events
    WHERE sentiment IS NOT NULL
),
mentions AS (
    SELECT post, all_posts, sentiment, keyword, count(*) OVER (PARTITION BY keyword) AS mentioned
    FROM posts
    JOIN tech_keywords ON technology_rank IS NOT NULL AND contains(lower(text), lower(keyword))
)
SELECT a.keyword AS technology_a, b.keyword AS technology_b, count(*) AS post_count,
       a.mentioned AS count_a, b.mentioned AS count_b,
       count(*) * all_posts / (a.mentioned * b.mentioned) AS lift,
       avg(CASE sentiment WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 ELSE 0 END)
           AS net_sentiment
FROM mentions AS a JOIN mentions AS b USING (post, all_posts, sentiment)
WHERE a.keyword < b.keyword
GROUP BY a.keyword, b.keyword, a.mentioned, b.mentioned, all_posts
