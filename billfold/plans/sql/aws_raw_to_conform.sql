-- uses: raw_aws_groups
SELECT start_date, end_date, resource_group, amount::DOUBLE AS amount, source_system, tags, region,
       updated_at AS version_at, id IS NULL AS appended
FROM (SELECT * FROM conform_spendings UNION ALL BY NAME SELECT * EXCLUDE (id) FROM raw_aws_groups)
