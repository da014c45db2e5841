-- uses: parsed_aws_groups
SELECT report_id, source_system, delivered_at, start_date, end_date, resource_group, region,
       amount::DOUBLE AS amount
FROM parsed_aws_groups
WHERE reason IS NULL
