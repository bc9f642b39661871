-- Bronze rows that each keyword matches: at all, as a whole word, and alone.
WITH matches AS (
    SELECT keyword,
           regexp_matches(
               lower(text),
               '(^|[^\p{L}\p{Nd}])' || regexp_escape(lower(keyword)) || '($|[^\p{L}\p{Nd}])'
           ) AS is_whole,
           count(*) OVER (PARTITION BY row_id) = 1 AS is_sole
    FROM (SELECT text, row_number() OVER () AS row_id FROM bronze_events)
    JOIN tech_keywords ON contains(lower(text), lower(keyword))
)
SELECT keyword, count(is_whole) AS matched_rows,
       count(*) FILTER (is_whole) AS whole_word_rows, count(*) FILTER (is_sole) AS sole_match_rows,
       avg((NOT is_whole)::INT) AS inside_word_share
FROM tech_keywords LEFT JOIN matches USING (keyword)
GROUP BY keyword
