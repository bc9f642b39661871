-- Distance to the broker's end per stream, partition and day.
WITH readings AS (
    SELECT *, greatest(latest_offset - end_offset, 0) AS behind
    FROM (SELECT query_id, started_at, unnest(offsets, recursive := true)
          FROM (SELECT DISTINCT * FROM progress_reports))
    WHERE "partition" IS NOT NULL AND end_offset IS NOT NULL AND latest_offset IS NOT NULL
)
SELECT query_id, "partition", (started_at AT TIME ZONE 'UTC')::DATE AS report_date,
       count(*) AS readings, max(behind) AS max_lag, avg(behind) AS mean_lag,
       last(behind ORDER BY started_at, behind) AS last_lag
FROM readings
GROUP BY ALL
