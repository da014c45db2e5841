-- The groups and lines of both providers, valid or not.
-- uses: parsed_aws_groups, parsed_gcp_lines
SELECT 'aws' AS provider, report_id AS record_id, source_system, delivered_at, resource_group, region,
       NULL::VARCHAR AS tags, reason
FROM parsed_aws_groups
UNION ALL
SELECT 'gcp', line_id, source_system, delivered_at, service, region, project_id, reason FROM parsed_gcp_lines
