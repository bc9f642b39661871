-- Violations of the default business rules.
WITH
described AS (
    SELECT *,
           CASE WHEN regexp_matches("timestamp", '^\d{4}-\d\d-\d\d') AND "timestamp" >= '0001'
                THEN try_cast(left("timestamp", 10) AS DATE) END AS event_date,
           (kafka_timestamp AT TIME ZONE 'UTC')::DATE AS arrival_date,
           EXISTS (SELECT 1 FROM tech_keywords WHERE contains(lower(text), lower(keyword)))
               AS is_tech
    FROM sentiment_events
),
satisfied AS (
    SELECT count(*) AS checked,
           count(nullif(event_id, '')) AS id_present,
           count(nullif(author_id, '')) AS author_present,
           count(*) FILTER (is_tech) AS tech_text,
           count(event_date) AS date_valid,
           count(*) - count(*) FILTER (event_date > arrival_date + 1) AS date_not_future,
           count(*) FILTER (sentiment IN ('positive', 'neutral', 'negative')) AS label_known,
           count(*) FILTER (sentiment_score BETWEEN 0 AND 1) AS score_in_range
    FROM described
)
SELECT rule, checked, checked - fine AS violations,
       violations / greatest(checked, 1) AS violation_share, violations = 0 AS passed
FROM (UNPIVOT satisfied ON COLUMNS(* EXCLUDE (checked)) INTO NAME rule VALUE fine)
