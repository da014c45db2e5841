WITH objects AS (
    SELECT * FROM gcp_export_lines
    WHERE json_type(CASE WHEN json_valid(payload) THEN payload::JSON END) = 'OBJECT'
), entries AS (
    SELECT source_system, delivered_at, unnest(json_keys(payload)) AS field,
           unnest(json_type(payload, '$.*')) AS kind
    FROM objects
)
SELECT field,
       CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN kind = 'VARCHAR' THEN 'string'
            ELSE lower(kind) END AS json_type,
       count(*) AS line_count, count(*) / (SELECT count(*) FROM objects) AS share,
       count(DISTINCT source_system) AS accounts, min(delivered_at) AS first_seen_at,
       max(delivered_at) AS last_seen_at
FROM entries
GROUP BY 1, 2
