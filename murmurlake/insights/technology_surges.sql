-- Runs of hours in which far more of the active authors mention a technology than usually do.
WITH
posts AS (SELECT *, floor(epoch_us(kafka_timestamp) / 3600e6) AS hour_number FROM sentiment_events),
volumes AS (SELECT hour_number, count(DISTINCT author_id) AS active FROM posts GROUP BY ALL),
mentions AS (
    SELECT keyword AS technology, hour_number,
           count(DISTINCT author_id) AS authors, count(*) AS mentioned,
           sum(CASE sentiment WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 ELSE 0 END) AS balance
    FROM posts
    JOIN tech_keywords ON technology_rank IS NOT NULL AND contains(lower(text), lower(keyword))
    GROUP BY ALL
),
compared AS (
    SELECT *, sum(authors) OVER (PARTITION BY technology)
              / (SELECT nullif(sum(active), 0) FROM volumes) * active AS expected
    FROM mentions JOIN volumes USING (hour_number)
),
runs AS (
    SELECT *, hour_number - row_number() OVER (PARTITION BY technology ORDER BY hour_number) AS run
    FROM compared
    WHERE authors >= 2 * expected AND 2 * (sqrt(authors) - sqrt(expected)) >= 3.5
)
SELECT technology,
       to_timestamp(min(hour_number) * 3600) AS surge_start,
       to_timestamp((max(hour_number) + 1) * 3600) AS surge_end,
       sum(mentioned)::BIGINT AS post_count, sum(authors) / sum(expected) AS times_usual,
       sum(balance) / sum(mentioned) AS net_sentiment
FROM runs
GROUP BY technology, run
