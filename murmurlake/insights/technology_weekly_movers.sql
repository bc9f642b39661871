-- Every technology's count and rank per week, against the week before.
WITH
counts AS (
    SELECT date_trunc('week', kafka_timestamp AT TIME ZONE 'UTC')::DATE AS week_start,
           keyword AS technology,
           count(*) FILTER (contains(lower(text), lower(keyword))) AS post_count
    FROM sentiment_events JOIN tech_keywords ON technology_rank IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY week_start ORDER BY post_count DESC)::INT AS "position"
    FROM counts
)
SELECT ranked.*, earlier.post_count AS previous_count, earlier."position" AS previous_position,
       (ranked.post_count - earlier.post_count) / nullif(earlier.post_count, 0) AS growth
FROM ranked LEFT JOIN ranked AS earlier
  ON earlier.technology = ranked.technology AND earlier.week_start = ranked.week_start - 7
