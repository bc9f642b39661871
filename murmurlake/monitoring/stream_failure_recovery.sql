-- Each failed batch and the next success of its stream.
WITH failed AS (
    SELECT DISTINCT run_id, batch_id, query_id, stage, started_at AS failed_at,
           split_part(error, ':', 1) AS error_kind,
           (SELECT min(later.started_at) FROM progress_reports AS later
            WHERE later.query_id = report.query_id AND later.error IS NULL
              AND later.started_at > report.started_at) AS recovered_at
    FROM progress_reports AS report
    WHERE error IS NOT NULL
)
SELECT *, (epoch_us(recovered_at) - epoch_us(failed_at)) // 1000 AS downtime_ms FROM failed
