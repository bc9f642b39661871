-- Silver, and the first qualifying Bronze copy of each id that it lacks.
WITH firsts AS (
    SELECT DISTINCT ON (event_id) *
    FROM bronze_events
    WHERE trim(text, ' ') <> ''
          AND EXISTS (SELECT 1 FROM tech_keywords WHERE contains(lower(text), lower(keyword)))
    ORDER BY kafka_timestamp, topic, "partition", "offset"
)
SELECT *, NULL::DATE AS load_week FROM tech_events
UNION ALL
SELECT *, date_trunc('week', kafka_timestamp AT TIME ZONE 'UTC')::DATE
FROM firsts ANTI JOIN tech_events ON firsts.event_id IS NOT DISTINCT FROM tech_events.event_id
