-- The rows that loading all AWS pages merges into the clean zone.
-- uses: aws_versions
SELECT start_date, resource_group, source_system, region, end_date, NULL::VARCHAR AS tags, amount,
       delivered_at, count(*) OVER same_key AS versions
FROM aws_versions
WINDOW same_key AS (PARTITION BY start_date, resource_group, source_system, region)
QUALIFY row_number() OVER (same_key ORDER BY delivered_at DESC, end_date, amount) = 1
