-- Each topic record's status against the event schema.
WITH
records AS (
    SELECT *, CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS event
    FROM (SELECT *, try_cast(try(decode(value)) AS JSON) AS parsed FROM topic_records)
),
checked AS (
    SELECT *,
           ['event_id', 'source', 'author_id', 'timestamp', 'text',
            'language', 'url', 'ingested_at']
               AS expected,
           list_distinct(json_keys(event)) AS present
    FROM records
),
causes AS (
    SELECT *,
           list_filter(expected, lambda field: NOT list_contains(present, field)) AS missing,
           list_filter(expected,
                       lambda field: json_type(event, '/' || field) NOT IN ('VARCHAR', 'NULL'))
               AS mistyped,
           list_filter(present, lambda field: NOT list_contains(expected, field)) AS extra
    FROM checked
)
SELECT topic, "partition", "offset",
       CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'no_value'
            WHEN event IS NULL THEN 'not_an_object'
            WHEN len(missing) > 0 THEN 'missing_field'
            WHEN len(mistyped) > 0 THEN 'wrong_type'
            WHEN len(extra) > 0 THEN 'extra_field'
            ELSE 'valid' END AS status,
       list_sort(CASE status WHEN 'missing_field' THEN missing WHEN 'wrong_type' THEN mistyped
                             WHEN 'extra_field' THEN extra ELSE [] END) AS fields
FROM causes
