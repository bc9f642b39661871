WITH lines AS (
    SELECT doc_id,
           generate_subscripts(string_split(text, chr(10)), 1) AS number,
           unnest(string_split(text, chr(10))) AS line
    FROM documents
    WHERE text <> ''
), filled AS (
    SELECT doc_id, number,
           regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS bare
    FROM lines
    WHERE bare <> ''
), windows AS (
    SELECT doc_id,
           number AS first_line,
           lead(number, 2) OVER onward AS last_line,
           [bare, lead(bare, 1) OVER onward, lead(bare, 2) OVER onward] AS content
    FROM filled
    WINDOW onward AS (PARTITION BY doc_id ORDER BY number)
    QUALIFY last_line IS NOT NULL
), later AS (
    SELECT * FROM windows
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, first_line) > 1
), covered AS (
    SELECT DISTINCT doc_id, unnest(generate_series(first_line, last_line)) AS number FROM later
), runs AS (
    SELECT *, number - row_number() OVER (PARTITION BY doc_id ORDER BY number) AS run FROM covered
), rebuilt AS (
    SELECT doc_id,
           string_agg(line, chr(10) ORDER BY number) FILTER (run IS NULL) AS remaining,
           count(*) AS n_lines,
           count(run) AS n_removed,
           count(DISTINCT run) AS n_spans
    FROM lines LEFT JOIN runs USING (doc_id, number)
    GROUP BY doc_id
)
SELECT doc_id,
       CASE WHEN text IS NOT NULL THEN coalesce(remaining, '') END AS text,
       coalesce(n_lines, 0) AS n_lines,
       coalesce(n_removed, 0) AS n_removed,
       coalesce(n_spans, 0) AS n_spans
FROM documents LEFT JOIN rebuilt USING (doc_id)
