-- uses: landed_rows
WITH contents AS (
    SELECT provider, source_system, delivered_at, list_sort(list(payload)) AS payloads, count(*) AS row_count,
           sum(strlen(payload))::BIGINT AS payload_bytes
    FROM landed_rows
    GROUP BY ALL
)
SELECT provider, source_system, delivered_at,
       min(delivered_at) OVER (PARTITION BY provider, source_system, payloads) AS original_at,
       row_count, payload_bytes
FROM contents
QUALIFY delivered_at > original_at
