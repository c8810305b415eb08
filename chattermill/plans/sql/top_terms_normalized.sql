WITH pieces AS (
    SELECT timestamp_ms,
           unnest(regexp_split_to_array(lower(replace(text, 'İ', 'i' || chr(775))), '[\t-\r\x{85}\p{Z}]')) AS piece
    FROM statuses
), terms AS (
    SELECT floor(timestamp_ms / 10000)::BIGINT * 10000 AS pane_ms,
           unnest(regexp_extract_all(piece, '[\p{L}\p{M}\p{N}]{3,}')) AS term
    FROM pieces
    WHERE NOT regexp_matches(piece, '^(@|https?://)')
)
SELECT label_ms, (row_number() OVER (PARTITION BY label_ms ORDER BY count(*) DESC, term))::INTEGER AS position,
       term, count(*) AS n
FROM (SELECT term, pane_ms + unnest(range(0, 60000, 10000)) AS label_ms FROM terms)
GROUP BY label_ms, term
QUALIFY position <= 10
