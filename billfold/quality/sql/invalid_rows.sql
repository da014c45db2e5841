-- uses: landed_items
SELECT provider, record_id, reason, source_system, count(*) AS rejects
FROM landed_items
WHERE reason IS NOT NULL
GROUP BY ALL
