-- uses: landed_items
WITH cells AS (
    SELECT provider, source_system,
           unnest(['resource_group', 'source_system', 'tags', 'region']) AS column_name,
           unnest([resource_group, source_system, tags, region]) AS value,
           unnest([40, 10, 20, 20]) AS width
    FROM landed_items
    WHERE reason IS NULL
)
SELECT provider, source_system, column_name, value, length(value)::INT AS value_length, count(*) AS occurrences
FROM cells
WHERE length(value) > width
GROUP BY ALL
