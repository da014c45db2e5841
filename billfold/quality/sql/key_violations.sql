WITH versions AS (
    SELECT *, updated_at = max(updated_at) OVER (
                  PARTITION BY start_date, resource_group, source_system, region) AS is_newest
    FROM (SELECT * REPLACE (coalesce(region, 'region') AS region) FROM conform_spendings)
), counted AS (
    SELECT start_date, resource_group, source_system, region, count(*) AS row_count,
           count(DISTINCT coalesce(amount::VARCHAR, 'null')) FILTER (is_newest) AS newest_amounts
    FROM versions
    GROUP BY ALL
)
SELECT start_date, resource_group, source_system, region,
       CASE WHEN start_date IS NULL OR resource_group IS NULL OR source_system IS NULL THEN 'null_key'
            WHEN newest_amounts > 1 THEN 'ambiguous'
            WHEN row_count > 1 THEN 'duplicate' END AS violation,
       row_count, newest_amounts
FROM counted
WHERE violation IS NOT NULL
