-- The five most mentioned technologies of each six-hour window.
WITH counts AS (
    SELECT floor(epoch_us(kafka_timestamp) / 3600e6) - back AS first_hour,
           keyword AS technology, count(*) AS post_count
    FROM (SELECT *, unnest(range(6)) AS back FROM tech_events)
    JOIN tech_keywords ON technology_rank IS NOT NULL AND contains(lower(text), lower(keyword))
    GROUP BY ALL
)
SELECT to_timestamp(first_hour * 3600) AS window_start,
       to_timestamp((first_hour + 6) * 3600) AS window_end,
       technology,
       row_number() OVER (PARTITION BY first_hour ORDER BY post_count DESC, technology)::INT
           AS "position",
       post_count
FROM counts
QUALIFY "position" <= 5
