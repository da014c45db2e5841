WITH costliest AS (
    SELECT source_system, resource_group
    FROM clean_spendings
    WHERE start_date BETWEEN DATE '2024-01-10' AND DATE '2024-02-29'
    GROUP BY ALL
    ORDER BY sum(amount) DESC NULLS FIRST, source_system, resource_group
    LIMIT 5
)
SELECT source_system, resource_group AS region,
       (row_number() OVER (PARTITION BY source_system, resource_group ORDER BY start_date))::INT AS point_no,
       start_date AS time, sum(amount)::DOUBLE AS value
FROM clean_spendings SEMI JOIN costliest USING (source_system, resource_group)
GROUP BY source_system, resource_group, start_date
