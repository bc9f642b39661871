-- The ten hashtags most used with each technology.
WITH uses AS (
    SELECT *, unnest(list_distinct(regexp_extract_all(lower(text), '#([\p{L}\p{Nd}_]+)', 1)))
                  AS hashtag
    FROM sentiment_events
)
SELECT keyword AS technology, hashtag,
       row_number() OVER (PARTITION BY keyword ORDER BY count(*) DESC, hashtag)::INT AS "position",
       count(*) AS post_count, count(DISTINCT author_id) AS authors
FROM uses
JOIN tech_keywords ON technology_rank IS NOT NULL AND contains(lower(text), lower(keyword))
WHERE hashtag NOT IN (SELECT lower(keyword) FROM tech_keywords)
GROUP BY keyword, hashtag
QUALIFY "position" <= 10
