WITH files AS (
    SELECT DISTINCT file_id, landed_at,
           regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r\n|\r|\n') AS pieces
    FROM feed_files
), lines AS (
    SELECT file_id, landed_at, len(pieces) AS last_line,
           generate_subscripts(pieces, 1) AS line, unnest(pieces) AS payload
    FROM files
)
SELECT row_number() OVER (ORDER BY landed_at, file_id, line) - 1 AS message_id,
       landed_at AS received_at,
       payload
FROM lines
WHERE line < last_line OR payload <> ''
