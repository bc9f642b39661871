-- The marts' history when refreshed week by week, without the times of the refreshes.
SELECT row_number() OVER (ORDER BY week_start) - 1 AS version, week_start,
       'overwrite' AS operation, sum(count(*)) OVER (ORDER BY week_start)::BIGINT AS posts
FROM (SELECT date_trunc('week', kafka_timestamp AT TIME ZONE 'UTC')::DATE AS week_start
      FROM sentiment_events)
GROUP BY week_start
