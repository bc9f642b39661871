-- Each Silver post's technologies: the main one, all, and those named as whole words.
WITH tagged AS (
    SELECT *, coalesce((
        SELECT list(keyword ORDER BY technology_rank, keyword) FROM tech_keywords
        WHERE technology_rank IS NOT NULL AND contains(lower(text), lower(keyword))
    ), []) AS technologies
    FROM tech_events
)
SELECT topic, "partition", "offset", event_id, technologies[1] AS technology, technologies,
       list_filter(technologies, lambda keyword: regexp_matches(
           lower(text),
           '(^|[^\p{L}\p{Nd}])' || regexp_escape(lower(keyword)) || '($|[^\p{L}\p{Nd}])'
       )) AS whole_word_technologies
FROM tagged
