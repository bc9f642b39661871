-- The first matching copy of each id that only keywords without a rank admit.
WITH matched AS (
    SELECT *,
           (SELECT list(keyword ORDER BY keyword) FROM tech_keywords
            WHERE contains(lower(text), lower(keyword))) AS new_keywords,
           (SELECT keyword FROM tech_keywords
            WHERE technology_rank IS NOT NULL AND contains(lower(text), lower(keyword))
            ORDER BY technology_rank, keyword LIMIT 1) AS technology
    FROM bronze_events
    WHERE trim(text, ' ') <> ''
)
SELECT DISTINCT ON (event_id) * EXCLUDE (technology)
FROM matched
WHERE new_keywords IS NOT NULL
QUALIFY count(technology) OVER (PARTITION BY event_id) = 0
ORDER BY kafka_timestamp, topic, "partition", "offset"
