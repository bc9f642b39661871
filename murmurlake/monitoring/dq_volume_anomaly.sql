-- Each calendar day's arrivals against the seven days before it.
WITH
arrivals AS (SELECT (kafka_timestamp AT TIME ZONE 'UTC')::DATE AS arrived FROM bronze_events),
calendar AS (
    SELECT unnest(generate_series(min(arrived), max(arrived), INTERVAL 1 DAY))::DATE AS arrival_date
    FROM arrivals
),
days AS (
    SELECT arrival_date, count(arrived) AS row_count
    FROM calendar LEFT JOIN arrivals ON arrived = arrival_date
    GROUP BY arrival_date
),
compared AS (
    SELECT *,
           CASE WHEN count(*) OVER earlier = 7 THEN avg(row_count) OVER earlier END
               AS baseline_mean,
           CASE WHEN count(*) OVER earlier = 7 THEN stddev_samp(row_count) OVER earlier END
               AS baseline_stddev
    FROM days
    WINDOW earlier AS (ORDER BY arrival_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT *, (row_count - baseline_mean) / nullif(baseline_stddev, 0) AS z_score,
       coalesce(abs(row_count - baseline_mean) > 3 * baseline_stddev, false) AS is_anomaly
FROM compared
