-- Each technology's share and mood per day of writing, and over seven days.
WITH
dated AS (
    SELECT *,
           CASE WHEN regexp_matches("timestamp", '^\d{4}-\d\d-\d\d') AND "timestamp" >= '0001'
                THEN try_cast(left("timestamp", 10) AS DATE) END AS event_date,
           count(*) OVER (PARTITION BY event_date) AS day_posts
    FROM sentiment_events
    WHERE sentiment IS NOT NULL
),
days AS (
    SELECT keyword AS technology, event_date, day_posts, count(*) AS post_count,
           sum(CASE sentiment WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 ELSE 0 END) AS balance
    FROM dated
    JOIN tech_keywords ON technology_rank IS NOT NULL AND contains(lower(text), lower(keyword))
    WHERE event_date IS NOT NULL
    GROUP BY ALL
)
SELECT technology, event_date, post_count, post_count / day_posts AS share_of_day,
       balance / post_count AS net_sentiment,
       (sum(post_count) OVER rolling)::BIGINT AS post_count_7d,
       sum(balance) OVER rolling / sum(post_count) OVER rolling AS net_sentiment_7d
FROM days
WINDOW rolling AS (PARTITION BY technology ORDER BY event_date RANGE INTERVAL 6 DAYS PRECEDING)
