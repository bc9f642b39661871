-- All panels, computed from the posts instead of the marts.
WITH
scored AS (SELECT * FROM sentiment_events WHERE sentiment IS NOT NULL),
labelled AS (
    SELECT 'kpi' AS panel, 'all' AS label, sentiment FROM scored
    UNION ALL
    SELECT 'kpi', 'all', NULL
    UNION ALL
    SELECT 'language', language, sentiment FROM scored
    UNION ALL
    SELECT 'timeline',
           CASE WHEN regexp_matches("timestamp", '^\d{4}-\d\d-\d\d') AND "timestamp" >= '0001'
                THEN try_cast(left("timestamp", 10) AS DATE) END::VARCHAR, sentiment
    FROM scored
    UNION ALL
    SELECT 'technology',
           (SELECT keyword FROM tech_keywords
            WHERE technology_rank IS NOT NULL AND contains(lower(text), lower(keyword))
            ORDER BY technology_rank, keyword LIMIT 1), sentiment
    FROM scored
),
counts AS (
    SELECT panel, label,
           count(*) FILTER (sentiment = 'positive') AS positive,
           count(*) FILTER (sentiment = 'neutral') AS neutral,
           count(*) FILTER (sentiment = 'negative') AS negative,
           count(sentiment) AS total
    FROM labelled
    WHERE label IS NOT NULL
    GROUP BY ALL
)
SELECT panel, label,
       row_number() OVER (
           PARTITION BY panel ORDER BY CASE WHEN panel <> 'timeline' THEN total END DESC, label
       )::INT AS "position",
       positive, neutral, negative, total,
       100 * positive / greatest(total, 1) AS positive_pct,
       100 * neutral / greatest(total, 1) AS neutral_pct,
       100 * negative / greatest(total, 1) AS negative_pct
FROM counts
QUALIFY panel = 'timeline' OR "position" <= 10
