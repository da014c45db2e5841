-- The daily sums of the picked GCP lines, marked if they win their clean key.
-- uses: ranked_gcp_lines
WITH sums AS (
    SELECT usage_start::DATE AS start_date, service AS resource_group, source_system, region,
           usage_end::DATE AS end_date, project_id AS tags, sum(cost) AS amount
    FROM ranked_gcp_lines
    WHERE is_picked
    GROUP BY ALL
)
SELECT * REPLACE (coalesce(region, 'region') AS region),
       row_number() OVER (PARTITION BY start_date, resource_group, source_system, coalesce(region, 'region')
                          ORDER BY end_date, tags, amount) = 1 AS wins
FROM sums
