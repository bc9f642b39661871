-- Silver's history when committed day by day, without the times of the commits.
SELECT row_number() OVER (ORDER BY arrival_date) - 1 AS version, arrival_date,
       'append' AS operation, count(*) AS rows_added,
       sum(count(*)) OVER (ORDER BY arrival_date)::BIGINT AS rows_total
FROM (SELECT (kafka_timestamp AT TIME ZONE 'UTC')::DATE AS arrival_date FROM tech_events)
GROUP BY arrival_date
