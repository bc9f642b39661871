-- Rows per arrival day after each step from Bronze to the technology mart.
WITH
described AS (
    SELECT *,
           trim(text, ' ') <> ''
           AND EXISTS (SELECT 1 FROM tech_keywords WHERE contains(lower(text), lower(keyword)))
               AS is_tech,
           (SELECT keyword FROM tech_keywords
            WHERE technology_rank IS NOT NULL AND contains(lower(text), lower(keyword))
            ORDER BY technology_rank, keyword LIMIT 1) AS technology
    FROM bronze_events
),
ranked AS (
    SELECT *, is_tech AND row_number() OVER (
        PARTITION BY is_tech, event_id ORDER BY kafka_timestamp, topic, "partition", "offset"
    ) = 1 AS is_kept
    FROM described
)
SELECT (kafka_timestamp AT TIME ZONE 'UTC')::DATE AS arrival_date, count(*) AS bronze_rows,
       count(*) FILTER (trim(text, ' ') <> '') AS text_rows, count(*) FILTER (is_tech) AS tech_rows,
       count(*) FILTER (is_kept) AS silver_rows,
       count(technology) FILTER (is_kept) AS technology_rows
FROM ranked
GROUP BY ALL
