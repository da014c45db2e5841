-- The clean zone after loading both providers into empty zones.
-- uses: aws_winners, gcp_picked_sums
SELECT DISTINCT ON (start_date, resource_group, source_system, region)
       provider, start_date, resource_group, source_system, region, end_date, tags, amount
FROM (SELECT 'aws' AS provider, * FROM aws_winners
      UNION ALL BY NAME
      SELECT 'gcp' AS provider, * FROM gcp_picked_sums WHERE wins)
ORDER BY provider
