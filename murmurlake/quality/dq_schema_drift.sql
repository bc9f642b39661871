-- Top-level members of the topic's records, by name and JSON type.
WITH
records AS (
    SELECT *, CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS event
    FROM (SELECT *, try_cast(try(decode(value)) AS JSON) AS parsed FROM topic_records)
),
members AS (
    SELECT member.key AS field,
           CASE WHEN member.type = 'VARCHAR' THEN 'string'
                WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(member.type) END AS json_type,
           "timestamp"
    FROM records, json_each(event) AS member
)
SELECT field, json_type, count(*) AS records,
       count(*) / (SELECT count(event) FROM records) AS share,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       json_type IN ('string', 'null') AND field IN (
           'event_id', 'source', 'author_id', 'timestamp', 'text', 'language', 'url', 'ingested_at'
       ) AS expected
FROM members
GROUP BY field, json_type
