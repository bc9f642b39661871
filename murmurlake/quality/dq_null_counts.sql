-- Null and blank values per column of the three post tables.
WITH
posts AS (
    SELECT 'bronze_events' AS table_name, * FROM bronze_events
    UNION ALL BY NAME SELECT 'tech_events' AS table_name, * FROM tech_events
    UNION ALL BY NAME SELECT 'sentiment_events' AS table_name, * FROM sentiment_events
),
wanted AS (
    SELECT table_name, unnest([
        'event_id', 'source', 'author_id', 'timestamp', 'text', 'language', 'url', 'ingested_at'
    ]) AS column_name
    FROM (SELECT unnest(['bronze_events', 'tech_events', 'sentiment_events']) AS table_name)
    UNION ALL
    SELECT 'sentiment_events', unnest(['sentiment', 'sentiment_score'])
)
SELECT table_name, column_name, count(cells) AS row_count,
       count(cells) FILTER ((cells ->> column_name) IS NULL) AS null_count,
       count(cells) FILTER (trim(cells ->> column_name, ' ') = '') AS blank_count,
       null_count / greatest(row_count, 1) AS null_share
FROM wanted LEFT JOIN (SELECT table_name, to_json(posts) AS cells FROM posts) USING (table_name)
GROUP BY table_name, column_name
