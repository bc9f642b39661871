-- Silver's language tags, judged against the default list.
SELECT language,
       nullif(regexp_extract(lower(trim(language, ' ')), '^([a-z]{2,3})(-[a-z0-9]+)*$', 1), '')
           AS base_language,
       CASE WHEN coalesce(trim(language, ' '), '') = '' THEN 'missing'
            WHEN base_language IS NULL THEN 'malformed'
            WHEN base_language IN ('ar', 'de', 'en', 'es', 'fr', 'hi', 'it', 'pt') THEN 'allowed'
            ELSE 'other' END AS status,
       post_count, post_count / sum(post_count) OVER () AS share
FROM (SELECT language, count(*) AS post_count FROM tech_events GROUP BY language)
