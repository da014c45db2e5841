-- uses: aws_versions, gcp_picked_sums, loaded_clean
SELECT zone, provider, source_system, count(*) AS row_count, sum(amount)::DOUBLE AS amount
FROM (
    SELECT 'clean' AS zone, provider, source_system, amount FROM loaded_clean
    UNION ALL SELECT 'conform', 'aws', source_system, amount FROM aws_versions
    UNION ALL SELECT 'conform', 'gcp', source_system, amount FROM gcp_picked_sums
    UNION ALL SELECT 'raw', 'aws', source_system, NULL FROM aws_cost_reports WHERE payload <> ''
    UNION ALL SELECT 'raw', 'gcp', source_system, NULL FROM gcp_export_lines
              WHERE NOT regexp_full_match(payload, '[ \t]*')
)
GROUP BY ALL
