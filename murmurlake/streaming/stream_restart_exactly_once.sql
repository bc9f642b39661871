-- Rows per event id in Bronze and in Silver after a run without stops.
WITH
records AS (
    SELECT *, CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS event
    FROM (SELECT *, try_cast(try(decode(value)) AS JSON) AS parsed FROM topic_records)
),
bronze AS (SELECT event ->> 'event_id' AS event_id, event ->> 'text' AS text FROM records),
silver AS (
    SELECT DISTINCT event_id, 1 AS kept
    FROM bronze
    WHERE trim(text, ' ') <> ''
          AND EXISTS (SELECT 1 FROM tech_keywords WHERE contains(lower(text), lower(keyword)))
)
SELECT bronze.event_id, count(*) AS bronze_rows, count(DISTINCT kept) AS silver_rows
FROM bronze LEFT JOIN silver ON bronze.event_id IS NOT DISTINCT FROM silver.event_id
GROUP BY ALL
