-- The rows of both landing tables.
SELECT 'aws' AS provider, report_id AS record_id, source_system, delivered_at, payload FROM aws_cost_reports
UNION ALL
SELECT 'gcp', line_id, source_system, delivered_at, payload FROM gcp_export_lines
