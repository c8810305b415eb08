WITH objects AS (
    SELECT 'top' AS scope, keys, members, arrival_ms FROM parsed_records
    UNION ALL SELECT 'user', user_keys, user_members, arrival_ms FROM parsed_records
), fields AS (
    SELECT scope, arrival_ms,
           unnest([{field: key, type: json_type(members[list_position(keys, key)])} FOR key IN list_distinct(keys)],
                  recursive := true)
    FROM objects
)
SELECT scope, field,
       CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS kind,
       count(*) AS records, min(arrival_ms) AS first_ms, max(arrival_ms) AS last_ms
FROM fields
GROUP BY ALL
