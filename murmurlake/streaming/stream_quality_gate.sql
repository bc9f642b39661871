-- Each Bronze row's faults, and the table that it belongs in.
WITH
dated AS (
    SELECT *, CASE WHEN regexp_matches("timestamp", '^\d{4}-\d\d-\d\d') AND "timestamp" >= '0001'
                   THEN try_cast(left("timestamp", 10) AS DATE) END AS event_date
    FROM bronze_events
),
judged AS (
    SELECT *, list_filter([
        CASE WHEN event_date IS NULL THEN 'bad_date' END,
        CASE WHEN coalesce(trim(author_id, ' '), '') = '' THEN 'no_author' END,
        CASE WHEN coalesce(trim(event_id, ' '), '') = '' THEN 'no_id' END,
        CASE WHEN coalesce(trim(text, ' '), '') = '' THEN 'no_text' END
    ], lambda reason: reason IS NOT NULL) AS reasons
    FROM dated
)
SELECT topic, "partition", "offset", event_id,
       CASE WHEN len(reasons) = 0 THEN 'accepted' ELSE 'quarantine' END AS route, reasons
FROM judged
