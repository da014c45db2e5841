-- uses: landed_rows, landed_items
SELECT provider, source_system, delivered_at, count(record_id) - count(reason) AS valid_items,
       count(reason) AS invalid_items, count(reason) = 0 AS accepted
FROM (SELECT DISTINCT provider, source_system, delivered_at FROM landed_rows)
LEFT JOIN landed_items USING (provider, source_system, delivered_at)
GROUP BY ALL
