-- uses: loaded_clean
WITH top AS (
    SELECT source_system, resource_group
    FROM loaded_clean
    WHERE start_date BETWEEN DATE '2024-02-14' AND DATE '2024-03-15'
    GROUP BY source_system, resource_group
    ORDER BY sum(amount) DESC NULLS FIRST, source_system, resource_group
    LIMIT 5
)
SELECT sum(amount)::DOUBLE AS value, source_system, resource_group AS region, start_date AS time
FROM loaded_clean JOIN top USING (source_system, resource_group)
GROUP BY source_system, resource_group, start_date
ORDER BY start_date DESC
