-- Silver's rows of the first eleven days with arrivals.
SELECT * FROM tech_events
QUALIFY dense_rank() OVER (ORDER BY (kafka_timestamp AT TIME ZONE 'UTC')::DATE) <= 11
