-- Durations of successful batches per stage and day.
SELECT stage, (started_at AT TIME ZONE 'UTC')::DATE AS report_date, count(*) AS batches,
       coalesce(sum(input_rows), 0)::BIGINT AS input_rows, avg(duration_ms) AS mean_ms,
       list(duration_ms ORDER BY duration_ms)[(95 * count(*) + 99) // 100] AS p95_ms,
       max(duration_ms) AS max_ms, count(*) FILTER (duration_ms > 10000) AS overruns,
       sum(inference_ms) FILTER (input_rows > 0)
           / sum(input_rows) FILTER (input_rows > 0 AND inference_ms IS NOT NULL)
           AS inference_ms_per_row
FROM (SELECT DISTINCT * FROM progress_reports)
WHERE error IS NULL AND duration_ms IS NOT NULL
GROUP BY stage, report_date
