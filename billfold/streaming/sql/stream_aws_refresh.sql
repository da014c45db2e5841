-- uses: aws_winners
SELECT start_date, resource_group, source_system, region, amount::DOUBLE AS amount, delivered_at AS version_at
FROM aws_winners
