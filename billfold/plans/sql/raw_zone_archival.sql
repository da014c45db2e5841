-- uses: raw_aws_groups, raw_gcp_lines
WITH items AS (
    SELECT id, updated_at = max(updated_at) OVER (
               PARTITION BY source_system, start_date, resource_group, coalesce(region, 'region')
           ) AS is_current
    FROM raw_aws_groups
    UNION ALL
    SELECT id, is_newest FROM raw_gcp_lines
)
SELECT id, source_system, updated_at, if(NOT bool_or(is_current), 'archive', 'raw') AS location,
       count(is_current) AS items, count(*) FILTER (is_current) AS current_items
FROM raw_data LEFT JOIN items USING (id)
GROUP BY id, source_system, updated_at
