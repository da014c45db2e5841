-- The conform rows that have a clean key.
SELECT * REPLACE (coalesce(region, 'region') AS region)
FROM conform_spendings
WHERE start_date IS NOT NULL AND resource_group IS NOT NULL AND source_system IS NOT NULL
